SELECT unit_number, booking_price AS total_demand, CAST(sum(received) AS DECIMAL(22, 2)) AS total_received,
       CAST(booking_price - sum(received) AS DECIMAL(22, 2)) AS total_balance
FROM (${booking_totals})
JOIN units USING (unit_id)
GROUP BY unit_number, booking_price
ORDER BY unit_number, booking_price
