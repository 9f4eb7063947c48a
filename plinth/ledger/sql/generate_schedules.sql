WITH unscheduled AS (
    SELECT * FROM bookings b
    WHERE booking_id NOT IN (SELECT booking_id FROM payment_schedules)
      AND ${template_error(b.schedule_template)} IS NULL
)
SELECT booking_id, instalment_no, milestone_name, CAST(NULL AS DATE) AS due_date, due_amount, 'Pending' AS status
FROM (${planned_instalments(unscheduled)})
