SELECT unit_number, CAST(sum(received) AS DECIMAL(22, 2)) AS total_received
FROM (${booking_totals})
JOIN units USING (unit_id)
GROUP BY unit_number
ORDER BY total_received DESC, unit_number
