SELECT booking_id, booking_code, client_id,
       CAST(sum(greatest(amount, 0)) AS DECIMAL(22, 2)) AS paid_in,
       CAST(sum(greatest(-amount, 0)) AS DECIMAL(22, 2)) AS refunded,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS still_held,
       max(payment_date) AS last_payment_date,
       CAST(DATE '2025-07-01' - max(payment_date) AS INTEGER) AS days_idle
FROM bookings
JOIN payments USING (booking_id)
WHERE booking_status = 'Cancelled'
GROUP BY booking_id, booking_code, client_id
HAVING sum(amount) > 0
