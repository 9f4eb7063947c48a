SELECT schedule_id, email, 'Payment Reminder - Instalment ' || instalment_no AS subject,
       concat('Dear ', client_name, E',\n\nThis is a reminder that your instalment ', instalment_no,
              ' for booking ', booking_code, ' of amount ₹', CASE WHEN demand_amount < 0 THEN '-' END,
              ${indian_grouping(rupees)}, right(CAST(demand_amount AS VARCHAR), 3),
              ' is due on ', due_date, E'.\n\nPlease ignore if already paid.\n\nThank you.') AS body,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS last_reminder_sent_at
FROM (SELECT *, CAST(floor(abs(demand_amount)) AS BIGINT) AS rupees FROM (${due_reminders}))
WHERE email <> ''
