SELECT k.block_id, k.project_id, k.block_code, count(DISTINCT u.unit_id) AS unit_count,
       count(b.booking_id) AS blockers, count(b.booking_id) > 0 AS refused
FROM blocks k
JOIN projects p ON p.project_id = k.project_id AND p.status = 'On Hold'
LEFT JOIN units u ON u.project_id = k.project_id AND u.block_code = k.block_code
LEFT JOIN bookings b ON b.unit_id = u.unit_id
GROUP BY k.block_id, k.project_id, k.block_code
