SELECT table_name, row_key, 'amount_match' AS rule,
       CAST(amount - basic_amount - gst_amount AS DECIMAL(22, 2)) AS difference
FROM (
    SELECT 'staging_payments' AS table_name, line_no AS row_key, amount, basic_amount, gst_amount
    FROM staging_payments
    UNION ALL
    SELECT 'payments', payment_id, amount, basic_amount, gst_amount FROM payments
)
WHERE amount <> basic_amount + gst_amount
