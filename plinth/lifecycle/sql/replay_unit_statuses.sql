WITH last_writes AS (
    SELECT DISTINCT ON (unit_id) * FROM (${journal_walk}) WHERE unit_write IS NOT NULL ORDER BY seq DESC
)
SELECT u.unit_id, coalesce(w.unit_write, u.status) AS status, w.booking_id, w.seq
FROM units u
LEFT JOIN last_writes w ON w.unit_id = u.unit_id
