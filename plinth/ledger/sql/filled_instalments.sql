-- Every stored instalment with the money it receives, and its status after that.
SELECT s.*, CAST(coalesce(a.received, 0) AS DECIMAL(12, 2)) AS allocated_amount,
       CASE WHEN a.received = s.due_amount THEN 'Paid'
            WHEN a.received > 0 THEN 'Partially Paid'
            ELSE s.status END AS posted_status
FROM payment_schedules s
LEFT JOIN (
    SELECT schedule_id, sum(allocated_amount) AS received FROM (${allocate_fifo}) GROUP BY schedule_id
) a ON a.schedule_id = s.schedule_id
