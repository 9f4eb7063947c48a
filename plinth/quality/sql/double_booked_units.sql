SELECT booking_id, unit_id, client_id,
       row_number() OVER (PARTITION BY unit_id ORDER BY created_at DESC NULLS FIRST, booking_id DESC) AS position,
       count(*) OVER (PARTITION BY unit_id) AS active_bookings,
       count(DISTINCT client_id) OVER (PARTITION BY unit_id) AS distinct_clients,
       received AS paid_amount
FROM (${booking_totals})
WHERE booking_status <> 'Cancelled'
QUALIFY active_bookings > 1
