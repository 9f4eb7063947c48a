WITH earned AS (
    SELECT b.booking_id, b.client_id, b.unit_id, r.payment_id, r.total_paid,
           (SELECT coalesce(max(agreement_id), 0) FROM agreements) AS highest_id
    FROM bookings b
    JOIN (${posted_receipts}) r ON r.booking_id = b.booking_id
    WHERE r.total_paid >= b.agreement_threshold_amount
      AND b.booking_id NOT IN (SELECT booking_id FROM agreements)
    QUALIFY row_number() OVER (PARTITION BY b.booking_id ORDER BY r.payment_id) = 1
)
SELECT e.booking_id,
       ${rising_id(e.payment_id, e.highest_id)} AS agreement_id,
       e.client_id, u.unit_number, 'Pending' AS agreement_status, e.payment_id, e.total_paid
FROM earned e
LEFT JOIN units u ON u.unit_id = e.unit_id
