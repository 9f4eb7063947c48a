SELECT schedule_id, booking_id, instalment_no, due_date,
       CASE WHEN changed THEN 'Overdue' ELSE status END AS status, changed
FROM (
    SELECT *, (status IN ('Pending', 'Partially Paid') AND due_date < DATE '2025-07-01') IS TRUE AS changed
    FROM payment_schedules
)
