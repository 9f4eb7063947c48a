SELECT booking_id, booking_status, agreement_status, received, total_paid
FROM (${journal_walk})
QUALIFY step = max(step) OVER (PARTITION BY booking_id)
