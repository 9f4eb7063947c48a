WITH ${form_outcomes}
SELECT seq, entity, ${status_and_message(error)}
FROM (
    SELECT seq, 'client' AS entity, error FROM client_rows
    UNION ALL
    SELECT seq, 'booking', error FROM booking_rows
    UNION ALL
    SELECT seq, 'payment', error FROM payment_rows
    UNION ALL
    SELECT seq, NULL, concat('Unknown sheet: ', sheet_name)
    FROM submissions
    WHERE submit = 'TRUE'
      AND coalesce(sheet_name, '') NOT IN ('Clients_Responses', 'Bookings_Responses', 'Payments_Responses')
)
