-- Walks through the journal one event at a time: a row per instalment after every event.
WITH RECURSIVE history AS MATERIALIZED (${journal_walk}),
opened AS (SELECT * FROM history WHERE step = 0),
plan_walk AS (
    SELECT booking_id, CAST(0 AS BIGINT) AS step, CAST(NULL AS BIGINT) AS seq, instalment_no,
           CAST(NULL AS DATE) AS due_date, due_amount, CAST(0 AS DECIMAL(12, 2)) AS given,
           CAST(0 AS DECIMAL(12, 2)) AS allocated_amount, 'Pending' AS status
    FROM (${planned_instalments(opened)})
    UNION ALL
    SELECT booking_id, step, seq, instalment_no, CASE WHEN redates THEN on_date ELSE due_date END,
           due_amount, given, allocated_amount + given,
           CASE WHEN cancels THEN 'Cancelled'
                WHEN given > 0 AND given = room THEN 'Paid'
                WHEN given > 0 THEN 'Partially Paid'
                WHEN kind = 'sweep' AND is_open AND due_date < on_date THEN 'Overdue'
                ELSE status END
    FROM (
        SELECT *, greatest(least(room, money + room - sum(room) OVER (PARTITION BY booking_id
                                                                     ORDER BY instalment_no)), 0) AS given
        FROM (
            SELECT p.booking_id, p.instalment_no, p.due_date, p.due_amount, p.allocated_amount, p.status,
                   e.step, e.seq, e.kind, e.on_date, e.cancels,
                   e.kind = 'due_date' AND e.instalment_no = p.instalment_no AS redates,
                   p.status IN ('Pending', 'Partially Paid') AS is_open,
                   CASE WHEN is_open THEN greatest(p.due_amount - p.allocated_amount, 0) ELSE 0 END AS room,
                   CASE WHEN e.instalment_no IS NULL AND e.amount > 0 THEN e.amount ELSE 0 END AS money
            FROM plan_walk p
            JOIN history e ON e.booking_id = p.booking_id AND e.step = p.step + 1
        )
    )
)
SELECT * FROM plan_walk
