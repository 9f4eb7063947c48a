WITH members AS (
    SELECT booking_id, booking_price, CAST(date_trunc('month', booking_date) AS DATE) AS cohort_month
    FROM bookings
    WHERE booking_price > 0 AND booking_date < DATE '2025-07-01'
),
ages AS (
    SELECT cohort_month,
           CAST(unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-06-01'))) AS INTEGER)
               AS age_months,
           count(*) AS booking_count, CAST(sum(booking_price) AS DECIMAL(22, 2)) AS booked_value
    FROM members
    GROUP BY cohort_month
),
curve AS (
    SELECT a.*, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(22, 2)) AS collected
    FROM ages a
    LEFT JOIN (SELECT * FROM payments JOIN members USING (booking_id)) p
           ON p.cohort_month = a.cohort_month AND p.payment_date < a.cohort_month + to_months(a.age_months + 1)
    GROUP BY ALL
)
SELECT *, ${percent(collected, booked_value)} AS collected_percent FROM curve
