WITH waiting AS (
    SELECT booking_id, unit_id, ${template_error(b.schedule_template)} AS error
    FROM bookings b
    WHERE booking_status = 'Booked'
),
plans AS (
    SELECT booking_id, count(*) AS instalments, sum(due_amount) AS scheduled
    FROM (${generate_schedules})
    GROUP BY booking_id
)
SELECT w.booking_id, w.unit_id, w.error,
       CASE WHEN w.error IS NULL THEN 'Holding' ELSE 'Booked' END AS booking_status,
       CASE WHEN u.unit_id IN (SELECT unit_id FROM waiting WHERE error IS NULL) THEN 'Hold'
            ELSE u.status END AS unit_status,
       CAST(coalesce(p.instalments, 0) AS INTEGER) AS instalments,
       CAST(coalesce(p.scheduled, 0) AS DECIMAL(22, 2)) AS scheduled_amount
FROM waiting w
LEFT JOIN units u ON u.unit_id = w.unit_id
LEFT JOIN plans p ON p.booking_id = w.booking_id
