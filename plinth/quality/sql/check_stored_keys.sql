WITH keys(table_name, rule, key_value, row_key) AS (
    SELECT 'projects', 'project_name', project_name, project_id FROM projects
    UNION ALL SELECT 'blocks', 'project_id,block_code', project_id || ',' || block_code, block_id FROM blocks
    UNION ALL SELECT 'units', 'project_id,unit_number', project_id || ',' || unit_number, unit_id FROM units
    UNION ALL SELECT 'buyers', 'client_code', client_code, client_id FROM buyers
    UNION ALL SELECT 'bookings', 'booking_code', booking_code, booking_id FROM bookings
    UNION ALL SELECT 'bookings', 'loose_code', trim(upper(booking_code), ' '), booking_id FROM bookings
    UNION ALL SELECT 'agreements', 'booking_id', CAST(booking_id AS VARCHAR), agreement_id FROM agreements
    UNION ALL SELECT 'payments', 'receipt_no', receipt_no, payment_id FROM payments
    UNION ALL SELECT 'payment_schedules', 'booking_id,instalment_no', booking_id || ',' || instalment_no, schedule_id
              FROM payment_schedules
    UNION ALL SELECT 'schedule_templates', 'template_name,instalment_no', template_name || ',' || instalment_no, NULL
              FROM schedule_templates
)
SELECT table_name, rule, key_value, count(*) AS row_count, min(row_key) AS first_row_key, max(row_key) AS last_row_key
FROM keys
GROUP BY table_name, rule, key_value
HAVING count(*) > 1
