SELECT project_name, block_code, floor_number, unit_id, units.unit_number, units.status AS unit_status,
       parking_code, booking_id, booking_status, booking_price, total_paid,
       if(booking_price > 0, ${percent(total_paid, booking_price)}, 0) AS payment_percent,
       client_name, agreement_status, agreement_date
FROM units
JOIN projects USING (project_id)
LEFT JOIN (${latest_active_booking}) USING (unit_id)
LEFT JOIN buyers USING (client_id)
LEFT JOIN agreements USING (booking_id)
