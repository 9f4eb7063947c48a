SELECT ${demand_columns(demand, received)}
FROM (
    SELECT CAST(sum(booking_price) AS DECIMAL(22, 2)) AS demand,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS received
    FROM bookings
    LEFT JOIN payments USING (booking_id)
)
