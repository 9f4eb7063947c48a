WITH swept AS (
    SELECT *, CASE WHEN posted_status IN ('Pending', 'Partially Paid') AND due_date < DATE '2025-07-01'
                   THEN 'Overdue' ELSE posted_status END AS final_status
    FROM (${filled_instalments})
),
reachable AS (
    SELECT p.booking_id
    FROM (${post_payments}) p
    JOIN bookings b ON b.booking_id = p.booking_id
    JOIN buyers c ON c.client_id = b.client_id
    WHERE p.agreement_status = 'Done' AND p.booking_status <> 'Cancelled' AND c.email <> ''
),
closed AS (
    SELECT *, (final_status IN ('Pending', 'Partially Paid') AND last_reminder_sent_at IS NULL
               AND due_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-06'
               AND booking_id IN (SELECT booking_id FROM reachable)) IS TRUE AS reminded
    FROM swept
)
SELECT schedule_id, booking_id, allocated_amount, final_status AS status, reminded,
       if(reminded, TIMESTAMPTZ '2025-07-01 00:00:00+00', last_reminder_sent_at) AS last_reminder_sent_at
FROM closed
