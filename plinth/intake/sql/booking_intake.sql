WITH stored_clients AS (SELECT *, CAST(NULL AS BIGINT) AS entered_seq FROM buyers),
outcomes AS MATERIALIZED (${booking_outcomes(stored_clients)})
SELECT o.seq, ${status_and_message(o.error)}, a.booking_id, a.project_id, a.unit_id, a.client_id,
       a.booking_date, a.booking_price, a.agreement_threshold_amount
FROM outcomes o
LEFT JOIN outcomes a ON a.seq = o.seq AND a.error IS NULL
