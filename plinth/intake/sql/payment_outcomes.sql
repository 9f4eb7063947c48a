-- Each ticked payment entry with its error, given a table of bookings known from entered_seq on.
WITH typed AS (
    SELECT s.seq, s.booking_code, s.receipt_no, b.booking_id, b.project_id,
           ${read_date(s.payment_date)} AS payment_date,
           ${read_money(s.amount)} AS amount,
           ${read_money(s.basic_amount)} AS basic_amount,
           ${read_money(s.gst_amount)} AS gst_amount,
           ${trimmed(s.payment_mode)} AS payment_mode,
           nullif(${trimmed(s.payment_type)}, '') AS payment_type,
           ${trimmed(s.bank_name)} AS bank_name
    FROM submissions s
    LEFT JOIN $1 b ON b.booking_code = s.booking_code AND (b.entered_seq < s.seq) IS NOT FALSE
    WHERE s.sheet_name = 'Payments_Responses' AND s.submit = 'TRUE'
),
checked AS (
    SELECT *, CASE
        WHEN coalesce(booking_code, '') = '' THEN 'Booking code is required'
        WHEN coalesce(receipt_no, '') = '' THEN 'Receipt number is required'
        WHEN payment_date IS NULL THEN 'Payment date is required'
        WHEN amount = 0 THEN 'Amount is required'
        WHEN booking_id IS NULL THEN 'Booking not found for code ' || booking_code
        WHEN amount + basic_amount + gst_amount IS NULL OR length(receipt_no) > 50
             OR length(payment_mode) > 50 OR length(bank_name) > 100 THEN 'Value too large'
        WHEN amount <> basic_amount + gst_amount THEN 'Amount mismatch'
        WHEN payment_type NOT IN ('Self Transfer', 'Loan') THEN 'Invalid payment type'
        WHEN receipt_no IN (SELECT receipt_no FROM payments) THEN 'Duplicate receipt'
    END AS own_error,
    (SELECT coalesce(max(payment_id), 0) FROM payments) AS highest_id
    FROM typed
)
SELECT *, ${rising_id(seq, highest_id)} AS payment_id,
       coalesce(own_error, CASE WHEN seq > min(seq) FILTER (own_error IS NULL) OVER (PARTITION BY receipt_no)
                                THEN 'Duplicate receipt' END) AS error
FROM checked
