SELECT total_revenue, total_units, sold_units, booked_units,
       CAST(${percent(booked_units, total_units)} AS DECIMAL(5, 2)) AS booking_conversion_rate,
       total_agreements, completed_agreements,
       CAST(${percent(completed_agreements, total_agreements)} AS DECIMAL(5, 2)) AS agreement_completion_rate
FROM (
    SELECT (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) FROM payments) AS total_revenue,
           (SELECT count(*) FROM units) AS total_units,
           (SELECT count(*) FROM units WHERE status = 'Sold') AS sold_units,
           (SELECT count(*) FROM units WHERE status <> 'Available') AS booked_units,
           (SELECT count(*) FROM agreements) AS total_agreements,
           (SELECT count(*) FROM agreements WHERE agreement_status IN ('Done', 'Completed')) AS completed_agreements
)
