WITH entries AS (
    SELECT booking_id, due_date AS entry_date, 'demand' AS entry_type, schedule_id AS entry_id, due_amount AS amount
    FROM payment_schedules
    WHERE status IS DISTINCT FROM 'Cancelled'
    UNION ALL
    SELECT booking_id, payment_date, 'receipt', payment_id, -amount FROM payments
)
SELECT booking_id, row_number() OVER lines AS line_no, entry_date, entry_type, entry_id, amount,
       CAST(sum(amount) OVER lines AS DECIMAL(22, 2)) AS balance
FROM entries
WHERE entry_date <= DATE '2025-07-01' AND booking_id IN (SELECT booking_id FROM bookings)
WINDOW lines AS (PARTITION BY booking_id ORDER BY entry_date, entry_type = 'receipt', entry_id)
