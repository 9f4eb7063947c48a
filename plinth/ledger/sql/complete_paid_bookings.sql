SELECT b.booking_id, b.unit_id, b.booking_status AS previous_status, r.payment_id, r.payment_date, r.total_paid
FROM bookings b
JOIN (${posted_receipts}) r ON r.booking_id = b.booking_id
WHERE r.schedule_id IS NULL AND r.total_paid >= b.booking_price
QUALIFY row_number() OVER (PARTITION BY b.booking_id ORDER BY r.payment_id) = 1
