WITH stored_bookings AS (SELECT *, CAST(NULL AS BIGINT) AS entered_seq FROM bookings),
outcomes AS MATERIALIZED (${payment_outcomes(stored_bookings)})
SELECT o.seq, ${status_and_message(o.error)}, a.payment_id, a.booking_id, a.project_id, a.receipt_no,
       a.payment_date, a.amount, a.payment_type
FROM outcomes o
LEFT JOIN outcomes a ON a.seq = o.seq AND a.error IS NULL
