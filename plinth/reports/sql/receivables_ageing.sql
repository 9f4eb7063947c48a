SELECT project_id,
       CASE WHEN days IS NULL THEN 'undated' WHEN days > 90 THEN 'over_90' WHEN days > 60 THEN '61-90'
            WHEN days > 30 THEN '31-60' WHEN days > 0 THEN '1-30' ELSE 'not_due' END AS bucket,
       count(*) AS instalment_count, count(DISTINCT booking_id) AS booking_count,
       CAST(sum(due_amount - allocated_amount) AS DECIMAL(22, 2)) AS open_amount
FROM (SELECT *, DATE '2025-07-01' - due_date AS days FROM (${filled_instalments}))
JOIN bookings USING (booking_id)
WHERE status IN ('Pending', 'Partially Paid', 'Overdue') AND due_amount > allocated_amount
  AND booking_status IS DISTINCT FROM 'Cancelled'
GROUP BY ALL
