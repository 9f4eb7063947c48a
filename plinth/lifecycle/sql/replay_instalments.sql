SELECT booking_id, instalment_no, due_date, due_amount, allocated_amount, status
FROM (${instalment_walk})
QUALIFY step = max(step) OVER (PARTITION BY booking_id)
