-- Works out every booking's balance afresh at every month end.
WITH month_ends AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2019-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS calendar(month)
),
balances AS (
    SELECT b.project_id, b.booking_id, m.month_end, b.booking_price - coalesce(sum(p.amount), 0) AS balance
    FROM bookings b
    JOIN month_ends m ON m.month_end >= b.booking_date
    LEFT JOIN payments p ON p.booking_id = b.booking_id AND p.payment_date <= m.month_end
    WHERE b.booking_status IS DISTINCT FROM 'Cancelled'
    GROUP BY b.project_id, b.booking_id, b.booking_price, m.month_end
)
SELECT project_id, month_end, count(*) AS booking_count, count(*) FILTER (balance > 0) AS owing_count,
       CAST(sum(greatest(balance, 0)) AS DECIMAL(22, 2)) AS outstanding,
       CAST(sum(greatest(-balance, 0)) AS DECIMAL(22, 2)) AS advances
FROM balances
GROUP BY ALL
