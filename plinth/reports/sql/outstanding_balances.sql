SELECT booking_id, unit_id, booking_price AS total_price, received AS paid_amount,
       CAST(booking_price - received AS DECIMAL(22, 2)) AS balance
FROM (${booking_totals})
