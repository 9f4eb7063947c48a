SELECT k.block_id, u.floor_number, p.project_name, k.block_code, k.total_floors,
       count(u.unit_id) AS total_units,
       count(*) FILTER (u.status = 'Available') AS available_units,
       count(*) FILTER (u.status = 'Sold') AS sold_units,
       count(b.booking_id) AS booked_units,
       CAST(coalesce(sum(b.booking_price), 0) AS DECIMAL(22, 2)) AS booked_value,
       CAST(coalesce(sum(b.total_paid), 0) AS DECIMAL(22, 2)) AS total_paid
FROM blocks k
JOIN projects p ON p.project_id = k.project_id
LEFT JOIN units u ON u.project_id = k.project_id AND u.block_code = k.block_code
LEFT JOIN (${latest_active_booking}) b ON b.unit_id = u.unit_id
GROUP BY k.block_id, u.floor_number, p.project_name, k.block_code, k.total_floors
