SELECT p.payment_id, p.booking_id, p.schedule_id,
       CASE WHEN s.schedule_id IS NULL THEN 'no_instalment' ELSE 'other_booking' END AS rule,
       s.booking_id AS owner_booking_id
FROM payments p
LEFT JOIN payment_schedules s ON s.schedule_id = p.schedule_id
WHERE p.schedule_id IS NOT NULL AND s.booking_id IS DISTINCT FROM p.booking_id
