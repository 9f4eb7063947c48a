-- Every allocation, with what was open on its instalment before it.
SELECT a.*,
       CAST(s.due_amount + a.allocated_amount
            - sum(a.allocated_amount) OVER (PARTITION BY a.schedule_id ORDER BY a.payment_id)
            AS DECIMAL(12, 2)) AS open_before
FROM (${allocate_fifo}) a
JOIN payment_schedules s ON s.schedule_id = a.schedule_id
