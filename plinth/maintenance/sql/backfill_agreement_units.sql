SELECT a.agreement_id, a.booking_id, coalesce(u.unit_number, a.unit_number) AS unit_number,
       u.unit_id IS NOT NULL AND u.unit_number IS DISTINCT FROM a.unit_number AS changed
FROM agreements a
LEFT JOIN bookings b ON b.booking_id = a.booking_id
LEFT JOIN units u ON u.unit_id = b.unit_id
