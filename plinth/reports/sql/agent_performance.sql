SELECT *, CASE WHEN booked_value > 0 THEN ${percent(collected, booked_value)} END AS collected_percent
FROM (
    SELECT nullif(lower(${unpadded(booked_by)}), '') AS agent, count(*) AS booking_count,
           count(*) FILTER (received > 0) AS paying_count,
           count(*) FILTER (agreement_status IN ('Done', 'Completed')) AS signed_count,
           count(*) FILTER (booking_status = 'Cancelled') AS cancelled_count,
           CAST(sum(if(booking_status = 'Cancelled', 0, booking_price)) AS DECIMAL(22, 2)) AS booked_value,
           CAST(sum(if(booking_status = 'Cancelled', 0, received)) AS DECIMAL(22, 2)) AS collected
    FROM (${booking_totals})
    LEFT JOIN agreements USING (booking_id)
    GROUP BY ALL
)
