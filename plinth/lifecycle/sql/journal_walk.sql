-- Walks through each booking's journal one event at a time: a row of state after every event.
WITH RECURSIVE openings AS MATERIALIZED (
    SELECT DISTINCT ON (booking_id) * FROM ledger_events e
    WHERE kind = 'booking' AND booking_price IS NOT NULL AND ${template_error(e.schedule_template)} IS NULL
    ORDER BY seq
),
later AS MATERIALIZED (
    SELECT e.booking_id, e.seq, e.event_at, e.kind, e.instalment_no, e.on_date, e.status,
           CASE WHEN e.kind = 'payment' THEN e.amount END AS amount,
           row_number() OVER (PARTITION BY e.booking_id ORDER BY e.seq) - 1 AS step,
           o.unit_id, o.booking_price, o.threshold_amount, o.schedule_template
    FROM (SELECT DISTINCT * FROM ledger_events) e
    JOIN openings o ON o.booking_id = e.booking_id AND o.seq <= e.seq
),
walk AS (
    SELECT booking_id, CAST(0 AS BIGINT) AS step,
           CAST(0 AS DECIMAL(22, 2)) AS received, CAST(0 AS DECIMAL(22, 2)) AS total_paid,
           'Holding' AS booking_status, CAST(NULL AS VARCHAR) AS agreement_status,
           'Hold' AS unit_write, false AS cancels
    FROM openings
    UNION ALL
    SELECT booking_id, step, received, total_paid,
           CASE WHEN completes THEN 'Completed' WHEN creates THEN 'Agreement Pending'
                WHEN cancels THEN 'Cancelled' WHEN agreement_edit = 'Done' THEN 'Payment Collection'
                ELSE coalesce(booking_edit, booking_status) END,
           CASE WHEN creates THEN 'Pending' WHEN cancels AND agreement_status IS NOT NULL THEN 'Cancelled'
                ELSE coalesce(agreement_edit, agreement_status) END,
           CASE WHEN completes THEN 'Sold' WHEN creates THEN 'Ready for Agreement'
                WHEN cancels THEN 'Available' WHEN agreement_edit = 'Done' THEN 'Payment Collection' END,
           cancels
    FROM (
        SELECT *,
               amount IS NOT NULL AND agreement_status IS NULL AND total_paid >= threshold_amount AS creates,
               amount IS NOT NULL AND instalment_no IS NULL AND total_paid >= booking_price AS completes,
               (agreement_edit = 'Cancelled'
                OR booking_edit = 'Cancelled' AND booking_status <> 'Cancelled') IS TRUE AS cancels
        FROM (
            SELECT e.*, w.booking_status, w.agreement_status,
                   w.received + coalesce(e.amount, 0) AS received,
                   CASE WHEN e.amount IS NOT NULL AND e.instalment_no IS NULL THEN w.received + e.amount
                        ELSE w.total_paid END AS total_paid,
                   CASE WHEN e.kind = 'booking_status' THEN e.status END AS booking_edit,
                   CASE WHEN e.kind = 'agreement_status' AND w.agreement_status IS NOT NULL
                        THEN e.status END AS agreement_edit
            FROM walk w
            JOIN later e ON e.booking_id = w.booking_id AND e.step = w.step + 1
        )
    )
)
SELECT * FROM walk JOIN later USING (booking_id, step)
