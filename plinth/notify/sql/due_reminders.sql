WITH upcoming AS (
    SELECT * FROM payment_schedules
    WHERE due_date - DATE '2025-07-01' BETWEEN 0 AND 5
      AND last_reminder_sent_at IS NULL AND status IN ('Pending', 'Partially Paid')
),
signed AS (
    SELECT * FROM bookings
    WHERE booking_status <> 'Cancelled'
      AND booking_id IN (SELECT booking_id FROM agreements WHERE agreement_status = 'Done')
)
SELECT schedule_id, instalment_no, due_date, due_amount AS demand_amount, booking_code, client_name, email
FROM upcoming
JOIN signed USING (booking_id)
JOIN buyers USING (client_id)
