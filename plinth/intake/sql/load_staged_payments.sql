WITH matched AS (
    SELECT DISTINCT ON (s.line_no) s.*, b.booking_id, b.project_id
    FROM staging_payments s
    LEFT JOIN bookings b ON trim(upper(b.booking_code), ' ') = trim(upper(s.booking_code), ' ')
    ORDER BY b.booking_id
),
checked AS (
    SELECT *, CASE
        WHEN coalesce(booking_code, '') = '' OR coalesce(receipt_no, '') = '' OR payment_date IS NULL
             OR basic_amount IS NULL OR gst_amount IS NULL OR coalesce(amount, 0) = 0 THEN 'missing_field'
        WHEN booking_id IS NULL THEN 'unmatched'
        WHEN length(receipt_no) > 50 OR length(payment_mode) > 50 OR length(bank_name) > 100 THEN 'too_long'
        WHEN amount <> basic_amount + gst_amount THEN 'amount_mismatch'
        WHEN payment_type NOT IN ('Self Transfer', 'Loan') THEN 'bad_type'
        WHEN receipt_no IN (SELECT receipt_no FROM payments) THEN 'duplicate'
    END AS own_error
    FROM matched
),
outcomes AS (
    SELECT *, coalesce(own_error,
                       CASE WHEN line_no > min(line_no) FILTER (own_error IS NULL) OVER (PARTITION BY receipt_no)
                            THEN 'duplicate' ELSE 'loaded' END) AS outcome
    FROM checked
)
SELECT line_no, outcome,
       CASE WHEN outcome = 'loaded'
            THEN row_number() OVER (PARTITION BY outcome ORDER BY line_no)
                 + (SELECT coalesce(max(payment_id), 0) FROM payments) END AS payment_id,
       booking_id, project_id, receipt_no, payment_date, amount
FROM outcomes
