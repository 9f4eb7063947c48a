-- Each ticked client entry with its error, and the id that it gets if there is none.
WITH checked AS (
    SELECT *, CASE
        WHEN coalesce(client_code, '') = '' THEN 'Client code is required'
        WHEN coalesce(client_name, '') = '' THEN 'Client name is required'
        WHEN length(client_code) > 30 OR length(client_name) > 150 OR length(phone) > 20 OR length(email) > 150
             OR length(profession) > 100 OR length(id_type) > 50 OR length(id_number) > 50 THEN 'Value too large'
        WHEN client_code IN (SELECT client_code FROM buyers) THEN 'Duplicate client code'
    END AS own_error,
    coalesce(greatest((SELECT max(client_id) FROM buyers), (SELECT max(client_id) FROM bookings),
                      (SELECT max(client_id) FROM agreements)), 0) AS highest_id
    FROM submissions
    WHERE sheet_name = 'Clients_Responses' AND submit = 'TRUE'
)
SELECT seq, client_code, client_name, email, ${read_date(dob)} AS dob,
       ${rising_id(seq, highest_id)} AS client_id,
       coalesce(own_error, CASE WHEN seq > min(seq) FILTER (own_error IS NULL) OVER (PARTITION BY client_code)
                                THEN 'Duplicate client code' END) AS error
FROM checked
