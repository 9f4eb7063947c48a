SELECT project_name, unit_number, client_name, parking_code, unit_status, agreement_status, total_demand,
       total_received, total_balance, received_percent, instalment_no, milestone_name, due_date, due_amount,
       status AS schedule_status, last_reminder_sent_at
FROM (${unit_financials})
LEFT JOIN (${current_due_schedule}) USING (booking_id)
