SELECT s.schedule_id, s.booking_id, s.status, s.due_amount,
       CAST(sum(p.amount) AS DECIMAL(22, 2)) AS directed_amount, sum(p.amount) >= s.due_amount AS covered
FROM payment_schedules s
JOIN payments p ON p.schedule_id = s.schedule_id AND p.booking_id = s.booking_id
WHERE s.status IN ('Pending', 'Partially Paid', 'Overdue')
GROUP BY s.schedule_id, s.booking_id, s.status, s.due_amount
HAVING sum(p.amount) > 0
