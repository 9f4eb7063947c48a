WITH ticked AS (SELECT * FROM submissions WHERE submit = 'TRUE'),
incoming AS (
    SELECT 'staging_payments' AS table_name, line_no AS row_key, receipt_no AS key_value,
           receipt_no IN (SELECT receipt_no FROM payments) AS is_stored
    FROM staging_payments
    UNION ALL
    SELECT sheet_name, seq, receipt_no, receipt_no IN (SELECT receipt_no FROM payments)
    FROM ticked WHERE sheet_name = 'Payments_Responses'
    UNION ALL
    SELECT sheet_name, seq, booking_code, booking_code IN (SELECT booking_code FROM bookings)
    FROM ticked WHERE sheet_name = 'Bookings_Responses'
    UNION ALL
    SELECT sheet_name, seq, client_code, client_code IN (SELECT client_code FROM buyers)
    FROM ticked WHERE sheet_name = 'Clients_Responses'
)
SELECT table_name, row_key, CASE WHEN is_stored THEN 'stored' ELSE 'repeated' END AS rule, key_value,
       CASE WHEN NOT is_stored THEN min(row_key) OVER (PARTITION BY table_name, key_value) END AS first_row_key
FROM incoming
WHERE key_value <> ''
QUALIFY is_stored OR row_key > first_row_key
