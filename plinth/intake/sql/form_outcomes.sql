-- Common table expressions for the three forms in turn, each seeing what the one before accepted.
client_rows AS MATERIALIZED (${client_outcomes}),
known_clients AS (
    SELECT client_id, client_code, CAST(NULL AS BIGINT) AS entered_seq FROM buyers
    UNION ALL
    SELECT client_id, client_code, seq FROM client_rows WHERE error IS NULL
),
booking_rows AS MATERIALIZED (${booking_outcomes(known_clients)}),
known_bookings AS (
    SELECT booking_id, booking_code, project_id, unit_id, booking_price, CAST(NULL AS BIGINT) AS entered_seq
    FROM bookings
    UNION ALL
    SELECT booking_id, booking_code, project_id, unit_id, booking_price, seq FROM booking_rows WHERE error IS NULL
),
payment_rows AS MATERIALIZED (${payment_outcomes(known_bookings)})
