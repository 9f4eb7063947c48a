WITH links AS (
    SELECT 'units' AS table_name, unit_id AS row_key, 'project_id' AS rule, project_id AS parent FROM units
    UNION ALL SELECT 'bookings', booking_id, 'project_id', project_id FROM bookings
    UNION ALL SELECT 'bookings', booking_id, 'unit_id', unit_id FROM bookings
    UNION ALL SELECT 'bookings', booking_id, 'client_id', client_id FROM bookings
    UNION ALL SELECT 'agreements', agreement_id, 'booking_id', booking_id FROM agreements
    UNION ALL SELECT 'agreements', agreement_id, 'client_id', client_id FROM agreements
    UNION ALL SELECT 'payment_schedules', schedule_id, 'booking_id', booking_id FROM payment_schedules
    UNION ALL SELECT 'payments', payment_id, 'project_id', project_id FROM payments
    UNION ALL SELECT 'payments', payment_id, 'booking_id', booking_id FROM payments
    UNION ALL SELECT 'payments', payment_id, 'schedule_id', schedule_id FROM payments
),
parents AS (
    SELECT 'project_id' AS rule, project_id AS parent FROM projects
    UNION ALL SELECT 'unit_id', unit_id FROM units
    UNION ALL SELECT 'client_id', client_id FROM buyers
    UNION ALL SELECT 'booking_id', booking_id FROM bookings
    UNION ALL SELECT 'schedule_id', schedule_id FROM payment_schedules
)
SELECT table_name, row_key, rule FROM links ANTI JOIN parents USING (rule, parent) WHERE parent IS NOT NULL
UNION ALL
SELECT 'bookings', booking_id, 'schedule_template'
FROM bookings
WHERE schedule_template <> '' AND schedule_template NOT IN (SELECT template_name FROM schedule_templates)
