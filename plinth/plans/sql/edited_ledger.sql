-- Every stored booking after posting and then the staff's edits, with whether it has an agreement.
WITH posted AS MATERIALIZED (${post_payments}),
posted_bookings AS (SELECT p.*, b.unit_id FROM posted p JOIN bookings b USING (booking_id)),
posted_agreements AS MATERIALIZED (
    SELECT booking_id, agreement_id, agreement_status FROM agreements
    UNION ALL
    SELECT booking_id, agreement_id, agreement_status FROM (${create_agreements})
),
posted_units AS (
    SELECT DISTINCT u.unit_id, coalesce(p.unit_status, u.status) AS status
    FROM units u LEFT JOIN posted_bookings p USING (unit_id)
)
SELECT e.*, p.unit_id, booking_id IN (SELECT booking_id FROM posted_agreements) AS has_agreement
FROM (
    WITH bookings AS (FROM posted_bookings), agreements AS (FROM posted_agreements), units AS (FROM posted_units)
    SELECT * FROM (${apply_status_edits})
) e
JOIN posted_bookings p USING (booking_id)
