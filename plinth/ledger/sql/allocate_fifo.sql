-- An instalment's fill level just after a receipt, less its level just before.
WITH receipts AS (
    SELECT payment_id, booking_id, amount,
           sum(amount) OVER (PARTITION BY booking_id ORDER BY payment_id) AS paid
    FROM payments
    WHERE schedule_id IS NULL AND amount > 0
),
dues AS (
    SELECT schedule_id, booking_id, instalment_no, due_amount,
           sum(due_amount) OVER (PARTITION BY booking_id ORDER BY instalment_no) - due_amount AS ahead
    FROM payment_schedules
    WHERE status IN ('Pending', 'Partially Paid') AND due_amount > 0
)
SELECT payment_id, schedule_id, booking_id, instalment_no,
       CAST(least(greatest(paid - ahead, 0), due_amount)
            - least(greatest(paid - amount - ahead, 0), due_amount) AS DECIMAL(12, 2)) AS allocated_amount
FROM receipts
JOIN dues USING (booking_id)
WHERE allocated_amount > 0
