SELECT * EXCLUDE (due_date) FROM staging_payment_schedules WHERE due_date IS NULL
