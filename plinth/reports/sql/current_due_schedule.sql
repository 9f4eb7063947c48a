SELECT * EXCLUDE (schedule_id, gst_amount, remarks, created_at)
FROM payment_schedules
WHERE status IN ('Pending', 'Partially Paid')
