WITH ${form_outcomes},
receipts AS (
    SELECT booking_id, amount, 0 AS entered FROM payments
    UNION ALL
    SELECT booking_id, amount, amount FROM payment_rows WHERE error IS NULL
),
totals AS (
    SELECT b.booking_code, b.entered_seq IS NOT NULL AS is_new, b.project_id, b.unit_id, b.booking_price,
           CAST(coalesce(sum(if(b.entered_seq IS NULL, r.amount, r.entered)), 0) AS DECIMAL(22, 2)) AS received,
           CAST(coalesce(sum(r.entered), 0) AS DECIMAL(22, 2)) AS newly_received
    FROM known_bookings b
    LEFT JOIN receipts r ON r.booking_id = b.booking_id
    GROUP BY ALL
)
SELECT booking_code, is_new, project_name, unit_number, total_demand, total_received, newly_received,
       total_balance, received_percent
FROM (SELECT *, ${demand_columns(booking_price, received)} FROM totals)
JOIN projects USING (project_id)
JOIN units USING (unit_id)
