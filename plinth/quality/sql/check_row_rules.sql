SELECT * FROM (
    SELECT 'staging_payments' AS table_name, line_no AS row_key,
           unnest([CASE WHEN booking_code IS NULL THEN 'booking_code:null' END] || ${receipt_rules}) AS rule
    FROM staging_payments
    UNION ALL
    SELECT 'staging_payment_schedules', line_no,
           unnest([CASE WHEN booking_code IS NULL THEN 'booking_code:null' END] || ${instalment_rules})
    FROM staging_payment_schedules
)
WHERE rule IS NOT NULL
