SELECT *, booking_count + agreement_count > 0 AS refused
FROM (
    SELECT 'units' AS table_name, u.unit_id AS row_key,
           (SELECT count(*) FROM bookings WHERE unit_id = u.unit_id) AS booking_count,
           CAST(0 AS BIGINT) AS agreement_count
    FROM units u
    WHERE u.status = 'Available' AND u.project_id IN (SELECT project_id FROM projects WHERE status = 'Completed')
    UNION ALL
    SELECT 'buyers', c.client_id, (SELECT count(*) FROM bookings WHERE client_id = c.client_id),
           (SELECT count(*) FROM agreements WHERE client_id = c.client_id)
    FROM buyers c
    WHERE c.created_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'
)
