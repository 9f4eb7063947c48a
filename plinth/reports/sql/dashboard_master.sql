SELECT booking_id, booking_code, projects.project_id, project_name, units.unit_id, units.unit_number,
       booking_price AS booking_price_raw, total_paid AS total_paid_raw, balance AS balance_amount_raw,
       ${whole_rupees(booking_price)} AS booking_price_display,
       ${whole_rupees(total_paid)} AS total_received_display,
       ${whole_rupees(balance)} AS balance_amount_display,
       ${percent(total_paid, booking_price)} AS received_percent,
       booking_status, coalesce(agreement_status, 'Pending') AS agreement_status
FROM (SELECT *, CAST(booking_price - total_paid AS DECIMAL(22, 2)) AS balance FROM (${booking_totals}))
LEFT JOIN agreements USING (booking_id)
LEFT JOIN projects USING (project_id)
LEFT JOIN units USING (unit_id)
