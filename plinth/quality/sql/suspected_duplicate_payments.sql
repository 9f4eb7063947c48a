SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id, booking_id, amount,
       CAST(payment_date - lag(payment_date) OVER alike AS INTEGER) AS days_apart
FROM payments
WHERE amount > 0
WINDOW alike AS (PARTITION BY booking_id, amount ORDER BY payment_date, payment_id)
QUALIFY days_apart <= 3
