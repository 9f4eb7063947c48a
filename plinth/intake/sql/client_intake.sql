WITH outcomes AS MATERIALIZED (${client_outcomes})
SELECT o.seq, ${status_and_message(o.error)}, a.client_id, a.client_code, a.client_name, a.email, a.dob
FROM outcomes o
LEFT JOIN outcomes a ON a.seq = o.seq AND a.error IS NULL
