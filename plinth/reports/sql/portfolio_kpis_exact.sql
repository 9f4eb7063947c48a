SELECT ${demand_columns(demand, received)}
FROM (
    SELECT (SELECT CAST(sum(booking_price) AS DECIMAL(22, 2)) FROM bookings) AS demand,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS received
    FROM payments
    WHERE booking_id IN (SELECT booking_id FROM bookings)
)
