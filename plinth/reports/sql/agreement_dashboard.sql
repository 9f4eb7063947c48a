SELECT booking_id, booking_code, project_name, m.unit_number, booking_price_raw AS booking_price,
       total_paid_raw AS total_paid, balance_amount_raw AS balance_amount, received_percent, agreement_id,
       if(agreement_id IS NULL, 'Not Created', agreements.agreement_status) AS agreement_status
FROM (${dashboard_master}) m
LEFT JOIN agreements USING (booking_id)
