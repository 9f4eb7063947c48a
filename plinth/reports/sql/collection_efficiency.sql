WITH monthly AS (
    SELECT project_id, CAST(date_trunc('month', day) AS DATE) AS month,
           CAST(sum(due) AS DECIMAL(22, 2)) AS demanded, CAST(sum(paid) AS DECIMAL(22, 2)) AS collected
    FROM (
        SELECT booking_id, due_date AS day, due_amount AS due, 0 AS paid
        FROM payment_schedules
        WHERE due_date IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
        UNION ALL
        SELECT booking_id, payment_date, 0, amount FROM payments
    )
    JOIN bookings USING (booking_id)
    WHERE booking_status IS DISTINCT FROM 'Cancelled'
    GROUP BY ALL
),
running AS (
    SELECT *, sum(demanded) OVER months AS all_due, sum(collected) OVER months AS all_paid
    FROM monthly
    WINDOW months AS (PARTITION BY project_id ORDER BY month)
)
SELECT project_id, month, demanded, collected, CAST(all_due - all_paid AS DECIMAL(22, 2)) AS shortfall,
       CASE WHEN all_due > 0 THEN ${percent(all_paid, all_due)} END AS efficiency_percent
FROM running
