SELECT seq, booking_id, instalment_no, given AS allocated_amount, status AS schedule_status
FROM (${instalment_walk})
WHERE given > 0
