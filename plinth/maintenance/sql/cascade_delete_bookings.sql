WITH receipts AS (
    SELECT p.booking_id, s.schedule_id IS NOT NULL AS follows
    FROM payments p
    LEFT JOIN payment_schedules s ON s.schedule_id = p.schedule_id AND s.booking_id = p.booking_id
)
SELECT *, blockers > 0 AS refused
FROM (
    SELECT b.booking_id,
           (SELECT count(*) FROM agreements WHERE booking_id = b.booking_id) AS agreement_count,
           (SELECT count(*) FROM payment_schedules WHERE booking_id = b.booking_id) AS instalment_count,
           (SELECT count(*) FROM receipts WHERE booking_id = b.booking_id AND follows) AS payment_count,
           (SELECT count(*) FROM receipts WHERE booking_id = b.booking_id AND NOT follows) AS blockers
    FROM bookings b
    WHERE b.booking_status = 'Cancelled'
)
