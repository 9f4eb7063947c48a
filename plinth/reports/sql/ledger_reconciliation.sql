WITH receipts AS (
    SELECT booking_id, sum(amount) AS received, sum(amount) FILTER (schedule_id IS NOT NULL) AS directed,
           sum(amount) FILTER (schedule_id IS NULL AND amount < 0) AS refunded
    FROM payments
    GROUP BY booking_id
),
placed AS (SELECT booking_id, sum(allocated_amount) AS allocated FROM (${allocate_fifo}) GROUP BY booking_id),
plans AS (SELECT booking_id, sum(due_amount) AS scheduled FROM payment_schedules GROUP BY booking_id),
sums AS (
    SELECT booking_id, booking_price,
           CAST(coalesce(received, 0) AS DECIMAL(22, 2)) AS received,
           CAST(coalesce(directed, 0) AS DECIMAL(22, 2)) AS directed,
           CAST(coalesce(refunded, 0) AS DECIMAL(22, 2)) AS refunded,
           CAST(coalesce(allocated, 0) AS DECIMAL(22, 2)) AS allocated,
           CAST(coalesce(scheduled, 0) AS DECIMAL(22, 2)) AS scheduled
    FROM bookings
    FULL JOIN receipts USING (booking_id)
    FULL JOIN plans USING (booking_id)
    LEFT JOIN placed USING (booking_id)
)
SELECT booking_id, received, directed, refunded, allocated,
       CAST(received - directed - refunded - allocated AS DECIMAL(22, 2)) AS surplus,
       scheduled, CAST(booking_price - scheduled AS DECIMAL(22, 2)) AS schedule_gap
FROM sums
