SELECT DISTINCT ON (p.schedule_id)
       p.schedule_id, p.due_date AS old_due_date, coalesce(s.due_date, p.due_date) AS due_date, s.line_no,
       coalesce(s.due_date, p.due_date) IS DISTINCT FROM p.due_date AS changed
FROM payment_schedules p
LEFT JOIN bookings b ON b.booking_id = p.booking_id
LEFT JOIN staging_payment_schedules s
       ON trim(upper(s.booking_code), ' ') = trim(upper(b.booking_code), ' ')
      AND s.instalment_no = p.instalment_no AND s.due_date IS NOT NULL
ORDER BY s.line_no DESC
