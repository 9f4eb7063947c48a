WITH fills AS (
    SELECT schedule_id, sum(allocated_amount) AS received, max(payment_id) AS payment_id, count(*) AS receipt_count
    FROM (${allocate_fifo})
    GROUP BY schedule_id
)
SELECT s.schedule_id, s.booking_id, s.due_date, f.payment_id, p.payment_date AS settled_on, f.receipt_count,
       CAST(p.payment_date - s.due_date AS INTEGER) AS days_late
FROM fills f
JOIN payment_schedules s ON s.schedule_id = f.schedule_id AND s.due_amount = f.received
JOIN payments p ON p.payment_id = f.payment_id
