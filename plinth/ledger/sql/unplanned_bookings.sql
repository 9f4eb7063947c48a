FROM (
    SELECT booking_id, booking_status, booking_price, schedule_template,
           CASE WHEN coalesce(schedule_template, '') = '' THEN 'No schedule template'
                ELSE ${template_error(b.schedule_template)} END AS reason
    FROM bookings b ANTI JOIN payment_schedules USING (booking_id)
)
WHERE reason IS NOT NULL
