SELECT schedule_id, booking_id, instalment_no, due_amount, allocated_amount,
       CAST(due_amount - allocated_amount AS DECIMAL(12, 2)) AS open_amount, posted_status AS status
FROM (${filled_instalments}) s
WHERE s.status IN ('Pending', 'Partially Paid') AND due_amount > allocated_amount
