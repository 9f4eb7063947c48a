SELECT seq, column_name, ${read_money(cell)} AS number_value, CAST(NULL AS DATE) AS date_value,
       CASE WHEN ${leading_number(cell)} IS NULL THEN 'unreadable'
            WHEN number_value IS NULL THEN 'too_large' ELSE 'ok' END AS verdict
FROM submissions
UNPIVOT (cell FOR column_name IN (booking_price, agreement_threshold_amount, amount, basic_amount, gst_amount))
UNION ALL
SELECT seq, column_name, NULL, ${read_date(cell)} AS date_value,
       CASE WHEN date_value IS NULL THEN 'unreadable' ELSE 'ok' END
FROM submissions
UNPIVOT (cell FOR column_name IN (dob, booking_date, payment_date))
