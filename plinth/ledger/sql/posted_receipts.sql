-- Every receipt with its booking's cached total just after it is posted.
SELECT *, CAST(coalesce(last_value(CASE WHEN schedule_id IS NULL THEN running END IGNORE NULLS)
                        OVER (PARTITION BY booking_id ORDER BY payment_id), 0) AS DECIMAL(22, 2)) AS total_paid
FROM (SELECT *, sum(amount) OVER (PARTITION BY booking_id ORDER BY payment_id) AS running FROM payments)
