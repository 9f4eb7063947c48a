-- Posts all of the newer receipts from nothing, instead of winding bookings back.
WITH first_posting AS MATERIALIZED (${post_payments}),
afresh AS MATERIALIZED (WITH payments AS (FROM newer_payments) SELECT * FROM (${post_payments})),
reposted AS (WITH payments AS (FROM newer_payments) SELECT * FROM (${posted_receipts})),
moves AS (
    SELECT b.booking_id,
           min(r.payment_id) FILTER (r.total_paid >= b.agreement_threshold_amount
                                     AND a.agreement_id IS NULL AND f.agreement_status IS NULL) AS earned_by,
           max(r.payment_id) FILTER (r.schedule_id IS NULL AND r.total_paid >= b.booking_price) AS completed_by
    FROM bookings b
    JOIN reposted r ON r.booking_id = b.booking_id
    JOIN first_posting f ON f.booking_id = b.booking_id
    LEFT JOIN agreements a ON a.booking_id = b.booking_id
    GROUP BY b.booking_id
),
changes AS (
    SELECT booking_id, count(*) FILTER (o.amount IS NULL) AS added, count(*) FILTER (n.amount IS NULL) AS withdrawn,
           count(*) FILTER (o.amount <> n.amount
                            OR o.amount = n.amount AND o.schedule_id IS DISTINCT FROM n.schedule_id) AS corrected,
           coalesce(sum(n.amount), 0) - coalesce(sum(o.amount), 0) AS delta
    FROM payments o FULL JOIN newer_payments n USING (booking_id, payment_id)
    GROUP BY booking_id
)
SELECT booking_id, coalesce(added, 0) AS added, coalesce(withdrawn, 0) AS withdrawn,
       coalesce(corrected, 0) AS corrected, CAST(coalesce(delta, 0) AS DECIMAL(22, 2)) AS received_delta,
       f.total_paid AS old_total_paid, n.total_paid, f.allocated AS old_allocated, n.allocated,
       CASE WHEN completed_by >= coalesce(earned_by, completed_by) THEN 'Completed'
            WHEN earned_by IS NOT NULL THEN 'Agreement Pending' ELSE f.booking_status END AS booking_status,
       CASE WHEN earned_by IS NOT NULL THEN 'Pending' ELSE f.agreement_status END AS agreement_status
FROM first_posting f
JOIN afresh n USING (booking_id)
LEFT JOIN changes USING (booking_id)
LEFT JOIN moves USING (booking_id)
