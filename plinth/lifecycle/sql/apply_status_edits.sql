-- Walks through each booking's edits one at a time.
WITH RECURSIVE edits AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY seq) AS step
    FROM (SELECT DISTINCT booking_id, seq, kind, status FROM ledger_events)
    WHERE status IS NOT NULL
      AND (kind = 'booking_status'
           OR kind = 'agreement_status' AND booking_id IN (SELECT booking_id FROM agreements))
),
walk AS (
    SELECT b.booking_id, b.unit_id, a.agreement_id, CAST(0 AS BIGINT) AS step, CAST(NULL AS BIGINT) AS seq,
           false AS cancels, b.booking_status, a.agreement_status, CAST(NULL AS VARCHAR) AS unit_write
    FROM bookings b
    LEFT JOIN agreements a ON a.booking_id = b.booking_id
    UNION ALL
    SELECT booking_id, unit_id, agreement_id, step, seq, cancels,
           CASE WHEN cancels THEN 'Cancelled' WHEN signs THEN 'Payment Collection'
                WHEN kind = 'booking_status' THEN status ELSE booking_status END,
           CASE WHEN agreement_id IS NULL THEN NULL WHEN cancels THEN 'Cancelled'
                WHEN kind = 'agreement_status' THEN status ELSE agreement_status END,
           CASE WHEN cancels THEN 'Available' WHEN signs THEN 'Payment Collection' END
    FROM (
        SELECT w.booking_id, w.unit_id, w.agreement_id, w.booking_status, w.agreement_status,
               e.step, e.seq, e.kind, e.status,
               e.kind = 'agreement_status' AND e.status = 'Done' AS signs,
               e.status = 'Cancelled'
                   AND (e.kind = 'agreement_status' OR w.booking_status IS DISTINCT FROM 'Cancelled') AS cancels
        FROM walk w
        JOIN edits e ON e.booking_id = w.booking_id AND e.step = w.step + 1
    )
),
last_steps AS (SELECT DISTINCT ON (booking_id) * FROM walk ORDER BY step DESC),
unit_writes AS (SELECT DISTINCT ON (unit_id) * FROM walk WHERE unit_write IS NOT NULL ORDER BY seq DESC),
cancelled AS (
    SELECT booking_id, count(*) AS instalments
    FROM payment_schedules
    WHERE status = 'Cancelled' OR booking_id IN (SELECT booking_id FROM walk WHERE cancels)
    GROUP BY booking_id
)
SELECT l.booking_id, l.booking_status, l.agreement_status, coalesce(w.unit_write, u.status) AS unit_status,
       CAST(coalesce(c.instalments, 0) AS INTEGER) AS cancelled_instalments
FROM last_steps l
LEFT JOIN units u ON u.unit_id = l.unit_id
LEFT JOIN unit_writes w ON w.unit_id = u.unit_id
LEFT JOIN cancelled c ON c.booking_id = l.booking_id
