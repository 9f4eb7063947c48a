WITH created AS (${create_agreements}),
writes AS (
    SELECT b.booking_id, b.unit_id, c.payment_id, 1 AS step,
           'Agreement Pending' AS booking_status, 'Ready for Agreement' AS unit_status
    FROM created c
    JOIN bookings b ON b.booking_id = c.booking_id
    UNION ALL
    SELECT b.booking_id, b.unit_id, r.payment_id, 2, 'Completed', 'Sold'
    FROM bookings b
    JOIN (${posted_receipts}) r ON r.booking_id = b.booking_id
    WHERE r.schedule_id IS NULL AND r.total_paid >= b.booking_price
),
booking_writes AS (SELECT DISTINCT ON (booking_id) * FROM writes ORDER BY payment_id DESC, step DESC),
unit_writes AS (SELECT DISTINCT ON (unit_id) * FROM writes ORDER BY payment_id DESC, step DESC),
placed AS (SELECT booking_id, sum(allocated_amount) AS allocated FROM (${allocate_fifo}) GROUP BY booking_id)
SELECT b.booking_id, b.total_paid, CAST(coalesce(p.allocated, 0) AS DECIMAL(22, 2)) AS allocated,
       coalesce(bw.booking_status, b.booking_status) AS booking_status,
       coalesce(c.agreement_status, a.agreement_status) AS agreement_status,
       coalesce(uw.unit_status, u.status) AS unit_status
FROM (${booking_totals}) b
LEFT JOIN placed p ON p.booking_id = b.booking_id
LEFT JOIN booking_writes bw ON bw.booking_id = b.booking_id
LEFT JOIN created c ON c.booking_id = b.booking_id
LEFT JOIN agreements a ON a.booking_id = b.booking_id
LEFT JOIN units u ON u.unit_id = b.unit_id
LEFT JOIN unit_writes uw ON uw.unit_id = u.unit_id
