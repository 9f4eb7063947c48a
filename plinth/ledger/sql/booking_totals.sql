-- Every booking with its live sum of receipts and its cached total.
SELECT b.*,
       CAST(coalesce(t.received, 0) AS DECIMAL(22, 2)) AS received,
       CAST(coalesce(t.total_paid, 0) AS DECIMAL(22, 2)) AS total_paid
FROM bookings b
LEFT JOIN (
    SELECT booking_id, sum(amount) AS received, sum(amount) FILTER (payment_id <= last_undirected) AS total_paid
    FROM (
        SELECT *, max(payment_id) FILTER (schedule_id IS NULL) OVER (PARTITION BY booking_id) AS last_undirected
        FROM payments
    )
    GROUP BY booking_id
) t ON t.booking_id = b.booking_id
