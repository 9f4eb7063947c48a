SELECT booking_id, total_paid, received AS total_received,
       CAST(received - total_paid AS DECIMAL(22, 2)) AS stale_amount
FROM (${booking_totals})
