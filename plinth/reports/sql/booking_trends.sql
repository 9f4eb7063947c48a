SELECT CAST(date_trunc('month', booking_date) AS DATE) AS month, count(*) AS booking_count,
       CAST(sum(booking_price) AS DECIMAL(22, 2)) AS booking_revenue
FROM bookings
WHERE booking_status IS DISTINCT FROM 'Cancelled'
GROUP BY ALL
