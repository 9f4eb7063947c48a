-- The row count of a dataset, and the sum of one of its columns.
SELECT '$1' AS dataset, count(*) AS row_count, CAST(coalesce(sum($2), 0) AS DECIMAL(22, 2)) AS control_total
FROM (${$1})
