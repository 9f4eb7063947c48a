WITH sides AS (
    SELECT payment_id, project_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, amount, is_new
    FROM (SELECT *, false AS is_new FROM payments UNION ALL BY NAME SELECT *, true AS is_new FROM newer_payments)
),
paired AS (
    SELECT s.*, o.amount AS other_amount, o.payment_id IS NULL AS alone,
           o.project_id <> s.project_id OR o.month <> s.month AS moved
    FROM sides s
    LEFT JOIN sides o ON o.payment_id = s.payment_id AND o.is_new <> s.is_new
)
SELECT project_id, month,
       CAST(sum(if(is_new, 0, amount)) AS DECIMAL(22, 2)) AS reported,
       CAST(sum(if(is_new AND alone, amount, 0)) AS DECIMAL(22, 2)) AS added,
       CAST(sum(if(NOT is_new AND alone, -amount, 0)) AS DECIMAL(22, 2)) AS withdrawn,
       CAST(sum(if(is_new AND NOT alone, amount - other_amount, 0)) AS DECIMAL(22, 2)) AS corrected,
       CAST(sum(if(is_new AND moved, other_amount, 0)) AS DECIMAL(22, 2)) AS moved_in,
       CAST(sum(if(NOT is_new AND moved, -amount, 0)) AS DECIMAL(22, 2)) AS moved_out,
       CAST(sum(if(is_new, amount, 0)) AS DECIMAL(22, 2)) AS restated,
       count(*) FILTER (alone OR moved OR (is_new AND amount <> other_amount)) AS changed_receipts
FROM paired
GROUP BY project_id, month
