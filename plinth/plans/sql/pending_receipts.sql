WITH waits AS (
    SELECT payment_id, 1 AS export_no FROM payments ANTI JOIN bookings USING (booking_id)
    UNION ALL
    SELECT payment_id, 2
    FROM newer_payments ANTI JOIN bookings USING (booking_id) ANTI JOIN newer_bookings USING (booking_id)
),
latest AS (
    SELECT DISTINCT ON (payment_id) *
    FROM (SELECT *, 1 AS export_no FROM payments UNION ALL BY NAME SELECT *, 2 AS export_no FROM newer_payments)
    ORDER BY export_no DESC
)
SELECT payment_id, booking_id, project_id, receipt_no, payment_date, amount, since_export,
       CASE WHEN until_export = 2 THEN 'waiting' WHEN export_no = 1 THEN 'withdrawn' ELSE 'posted' END AS outcome
FROM latest
JOIN (SELECT payment_id, min(export_no) AS since_export, max(export_no) AS until_export FROM waits GROUP BY ALL)
    USING (payment_id)
