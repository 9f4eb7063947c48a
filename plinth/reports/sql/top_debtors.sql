WITH debts AS (
    SELECT project_id, client_id, count(*) AS booking_count,
           CAST(sum(booking_price - received) AS DECIMAL(22, 2)) AS outstanding
    FROM (${booking_totals})
    WHERE booking_price > received AND booking_status IS DISTINCT FROM 'Cancelled'
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(outstanding) OVER (PARTITION BY project_id) AS project_debt,
           CAST(row_number() OVER (PARTITION BY project_id ORDER BY outstanding DESC, client_id) AS INTEGER) AS place
    FROM debts
)
SELECT project_id, place AS position, client_id, client_name, booking_count, outstanding,
       CAST(${percent(outstanding, project_debt)} AS DECIMAL(5, 2)) AS share_percent
FROM ranked
LEFT JOIN buyers USING (client_id)
WHERE place <= 10
