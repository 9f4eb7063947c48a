SELECT booking_id, booking_code, project_name, units.unit_number, client_name, parking_code,
       ${demand_columns(booking_price, total_paid)}, agreement_status, units.status AS unit_status
FROM (${booking_totals})
JOIN buyers USING (client_id)
JOIN projects USING (project_id)
JOIN units USING (unit_id)
LEFT JOIN agreements USING (booking_id)
