WITH objects AS (
    SELECT seq, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload END AS body
    FROM submissions
    WHERE sheet_name = 'Payments_Json'
),
texts AS MATERIALIZED (
    SELECT seq, body, body ->> 'project_id' AS project_text, body ->> 'booking_id' AS booking_text,
           body ->> 'receipt_no' AS receipt_no, body ->> 'payment_date' AS date_text,
           body ->> 'amount' AS amount_text, body ->> 'basic_amount' AS basic_text,
           body ->> 'gst_amount' AS gst_text, body ->> 'payment_mode' AS payment_mode,
           body ->> 'payment_type' AS payment_type, body ->> 'bank_name' AS bank_name, body ->> 'remarks' AS remarks
    FROM objects
),
typed AS (
    SELECT *,
           TRY_CAST(regexp_extract(project_text, '^[+-]?\d+$') AS BIGINT) AS project_id,
           TRY_CAST(regexp_extract(booking_text, '^[+-]?\d+$') AS BIGINT) AS booking_id,
           TRY_CAST(regexp_extract(date_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS payment_date,
           ${payload_money(amount_text)} AS amount,
           ${payload_money(basic_text)} AS basic_amount,
           ${payload_money(gst_text)} AS gst_amount
    FROM texts
),
checked AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN project_text IS NOT NULL AND project_id IS NULL OR booking_text IS NOT NULL AND booking_id IS NULL
             OR date_text IS NOT NULL AND payment_date IS NULL OR amount_text IS NOT NULL AND amount IS NULL
             OR basic_text IS NOT NULL AND basic_amount IS NULL OR gst_text IS NOT NULL AND gst_amount IS NULL
             OR length(receipt_no) > 50 OR length(payment_mode) > 50 OR length(bank_name) > 100 THEN 'bad_value'
        WHEN project_id IS NULL OR booking_id IS NULL OR receipt_no IS NULL OR payment_date IS NULL
             OR amount + basic_amount + gst_amount IS NULL THEN 'missing_field'
        WHEN amount <> basic_amount + gst_amount THEN 'amount_mismatch'
        WHEN payment_type NOT IN ('Self Transfer', 'Loan') THEN 'bad_type'
        WHEN receipt_no IN (SELECT receipt_no FROM payments) THEN 'duplicate_receipt'
    END AS own_error, CASE
        WHEN project_id NOT IN (SELECT project_id FROM projects) THEN 'unknown_project'
        WHEN booking_id NOT IN (SELECT booking_id FROM bookings) THEN 'unknown_booking'
    END AS link_error
    FROM typed
),
outcomes AS MATERIALIZED (
    SELECT *, coalesce(own_error,
                       CASE WHEN seq > min(seq) FILTER (own_error IS NULL AND link_error IS NULL)
                                       OVER (PARTITION BY receipt_no) THEN 'duplicate_receipt' END,
                       link_error) AS error
    FROM checked
)
SELECT o.seq, o.error, a.project_id, a.booking_id, a.receipt_no, a.payment_date, a.amount, a.basic_amount,
       a.gst_amount, a.payment_mode, a.payment_type, a.bank_name, a.remarks
FROM outcomes o
LEFT JOIN outcomes a ON a.seq = o.seq AND a.error IS NULL
