WITH monthly AS (
    SELECT project_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, sum(amount) AS revenue
    FROM payments
    GROUP BY ALL
),
calendar AS (
    SELECT project_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM monthly
    GROUP BY project_id
),
filled AS (
    SELECT c.project_id, c.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(22, 2)) AS revenue,
           y.revenue AS earlier, coalesce(m.revenue, 0) - y.revenue AS change
    FROM calendar c
    LEFT JOIN monthly m ON m.project_id = c.project_id AND m.month = c.month
    LEFT JOIN monthly y ON y.project_id = c.project_id AND y.month = c.month - INTERVAL 1 YEAR
)
SELECT project_id, month, revenue,
       CAST(sum(revenue) OVER months AS DECIMAL(22, 2)) AS running_revenue,
       CAST(sum(revenue) OVER (months ROWS 2 PRECEDING) AS DECIMAL(22, 2)) AS revenue_3m,
       CASE WHEN earlier > 0 THEN ${percent(change, earlier)} END AS yoy_percent
FROM filled
WINDOW months AS (PARTITION BY project_id ORDER BY month)
