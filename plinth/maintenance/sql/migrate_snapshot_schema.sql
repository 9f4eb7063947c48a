SELECT * EXCLUDE (gst_amount),
       CASE WHEN booking_id IN (SELECT booking_id FROM bookings)
            THEN CAST(0 AS DECIMAL(12, 2)) END AS advance_amount
FROM payment_schedules
