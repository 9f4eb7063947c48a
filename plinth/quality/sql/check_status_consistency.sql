WITH findings AS (
    SELECT b.booking_id, b.booking_status, unnest([
        CASE WHEN b.booking_status = 'Cancelled' AND b.booking_id IN (
            SELECT booking_id FROM payment_schedules WHERE status IS DISTINCT FROM 'Cancelled'
        ) THEN 'live_instalment' END,
        CASE WHEN b.booking_status = 'Cancelled' AND a.agreement_id IS NOT NULL
                  AND a.agreement_status IS DISTINCT FROM 'Cancelled' THEN 'live_agreement' END,
        CASE WHEN a.agreement_status = 'Cancelled' AND b.booking_status IS DISTINCT FROM 'Cancelled'
             THEN 'cancelled_agreement' END,
        CASE WHEN b.booking_status IN ('Agreement Pending', 'Payment Collection') AND a.agreement_id IS NULL
             THEN 'no_agreement' END,
        CASE WHEN b.booking_status IN ('Holding', 'Agreement Pending', 'Payment Collection', 'Completed')
                  AND u.status = 'Available' THEN 'unit_available' END,
        CASE WHEN b.booking_status = 'Completed' AND b.received < b.booking_price THEN 'underpaid' END
    ]) AS rule
    FROM (${booking_totals}) b
    LEFT JOIN agreements a ON a.booking_id = b.booking_id
    LEFT JOIN units u ON u.unit_id = b.unit_id
)
SELECT booking_id, rule, booking_status FROM findings WHERE rule IS NOT NULL
