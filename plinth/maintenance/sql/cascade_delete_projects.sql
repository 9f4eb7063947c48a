WITH going_payments AS (
    SELECT project_id, payment_id FROM payments
    UNION
    SELECT b.project_id, y.payment_id
    FROM payments y
    JOIN payment_schedules s ON s.schedule_id = y.schedule_id AND s.booking_id = y.booking_id
    JOIN bookings b ON b.booking_id = s.booking_id
),
blocking AS (
    SELECT u.project_id FROM bookings b JOIN units u USING (unit_id) WHERE b.project_id <> u.project_id
    UNION ALL
    SELECT b.project_id
    FROM payments y
    JOIN bookings b USING (booking_id)
    ANTI JOIN going_payments g ON g.project_id = b.project_id AND g.payment_id = y.payment_id
)
SELECT *, blockers > 0 AS refused
FROM (
    SELECT p.project_id,
           (SELECT count(*) FROM units WHERE project_id = p.project_id) AS unit_count,
           (SELECT count(*) FROM bookings WHERE project_id = p.project_id) AS booking_count,
           (SELECT count(*) FROM agreements JOIN bookings b USING (booking_id)
            WHERE b.project_id = p.project_id) AS agreement_count,
           (SELECT count(*) FROM payment_schedules JOIN bookings b USING (booking_id)
            WHERE b.project_id = p.project_id) AS instalment_count,
           (SELECT count(*) FROM going_payments WHERE project_id = p.project_id) AS payment_count,
           (SELECT count(*) FROM blocking WHERE project_id = p.project_id) AS blockers
    FROM projects p
    WHERE p.status = 'On Hold'
)
