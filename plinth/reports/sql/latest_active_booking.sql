SELECT unit_id, booking_id, client_id, booking_status, booking_price, total_paid, created_at
FROM (${booking_totals})
WHERE booking_status <> 'Cancelled'
QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY created_at DESC NULLS FIRST, booking_id DESC) = 1
