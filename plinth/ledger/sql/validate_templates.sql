SELECT booking_id, schedule_template, ${template_error(b.schedule_template)} AS error
FROM bookings b
WHERE schedule_template <> ''
