WITH changes AS (
    SELECT * FROM (${journal_walk})
    QUALIFY booking_status IS DISTINCT FROM lag(booking_status) OVER (PARTITION BY booking_id ORDER BY step)
)
SELECT booking_id, CAST(row_number() OVER periods AS INTEGER) AS version, booking_status,
       seq AS from_seq, lead(seq) OVER periods AS to_seq,
       event_at AS valid_from, lead(event_at) OVER periods AS valid_to
FROM changes
WINDOW periods AS (PARTITION BY booking_id ORDER BY seq)
