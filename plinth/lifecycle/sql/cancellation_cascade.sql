WITH cancelled AS (
    SELECT * FROM bookings
    WHERE booking_status IS DISTINCT FROM 'Cancelled'
      AND booking_id IN (
          SELECT booking_id FROM ledger_events
          WHERE status = 'Cancelled'
            AND (kind = 'booking_status'
                 OR kind = 'agreement_status' AND booking_id IN (SELECT booking_id FROM agreements)))
)
SELECT * FROM (
    SELECT 'bookings' AS table_name, booking_id AS row_key, booking_status AS old_status, 'Cancelled' AS new_status
    FROM cancelled
    UNION ALL
    SELECT 'agreements', agreement_id, agreement_status, 'Cancelled'
    FROM agreements WHERE booking_id IN (SELECT booking_id FROM cancelled)
    UNION ALL
    SELECT 'payment_schedules', schedule_id, status, 'Cancelled'
    FROM payment_schedules WHERE booking_id IN (SELECT booking_id FROM cancelled)
    UNION ALL
    SELECT 'units', unit_id, status, 'Available'
    FROM units WHERE unit_id IN (SELECT unit_id FROM cancelled)
)
WHERE old_status IS DISTINCT FROM new_status
