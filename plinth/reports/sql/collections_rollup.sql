SELECT CAST(3 - bit_count(grouping(fiscal_year, project_id, payment_type)) AS INTEGER) AS depth,
       fiscal_year, project_id, payment_type,
       count(*) AS receipt_count, count(DISTINCT booking_id) AS booking_count,
       CAST(sum(basic_amount) AS DECIMAL(22, 2)) AS basic_amount,
       CAST(sum(gst_amount) AS DECIMAL(22, 2)) AS gst_amount,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS amount
FROM (SELECT *, CAST(year(payment_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year FROM payments)
GROUP BY ROLLUP (fiscal_year, project_id, payment_type)
HAVING count(*) > 0
