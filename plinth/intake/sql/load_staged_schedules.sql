WITH checked AS (
    SELECT s.*, b.booking_id, CASE
        WHEN b.booking_id IS NULL THEN 'unmatched'
        WHEN coalesce(s.instalment_no, 0) NOT BETWEEN 1 AND 15 OR s.due_amount IS NULL
             OR length(s.milestone_name) > 100
             OR s.status NOT IN ('Pending', 'Partially Paid', 'Paid', 'Overdue', 'Cancelled') THEN 'invalid'
        WHEN EXISTS (SELECT 1 FROM payment_schedules p
                     WHERE p.booking_id = b.booking_id AND p.instalment_no = s.instalment_no) THEN 'duplicate'
    END AS own_error
    FROM staging_payment_schedules s
    LEFT JOIN bookings b ON trim(upper(b.booking_code), ' ') = trim(upper(s.booking_code), ' ')
)
SELECT line_no, booking_id,
       coalesce(own_error,
                CASE WHEN line_no > min(line_no) FILTER (own_error IS NULL)
                                    OVER (PARTITION BY booking_id, instalment_no)
                     THEN 'duplicate' ELSE 'loaded' END) AS outcome,
       instalment_no, milestone_name, due_date, due_amount, coalesce(gst_amount, 0) AS gst_amount,
       coalesce(status, 'Pending') AS status,
       coalesce(created_at, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS created_at
FROM checked
