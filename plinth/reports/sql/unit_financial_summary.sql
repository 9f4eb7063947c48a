SELECT project_name, unit_number, booking_code, ${demand_columns(booking_price, received)}
FROM (${booking_totals})
JOIN projects USING (project_id)
JOIN units USING (unit_id)
