SELECT make_date(year(payment_date), month(payment_date), 1) AS month,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_revenue
FROM payments
GROUP BY ALL
ORDER BY ALL
