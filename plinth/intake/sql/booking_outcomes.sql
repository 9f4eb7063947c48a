-- Each ticked booking entry with its error, given a table of clients known from entered_seq on.
WITH typed AS (
    SELECT s.seq, s.booking_code, s.client_code, s.project_name, s.unit_number, s.schedule_template,
           ${read_date(s.booking_date)} AS booking_date,
           ${read_money(s.booking_price)} AS booking_price,
           ${read_money(s.agreement_threshold_amount)} AS agreement_threshold_amount,
           p.project_id, u.unit_id, c.client_id
    FROM submissions s
    LEFT JOIN (SELECT project_name, min(project_id) AS project_id FROM projects GROUP BY project_name) p
           ON p.project_name = nullif(s.project_name, '')
    LEFT JOIN units u ON u.project_id = p.project_id AND u.unit_number = nullif(s.unit_number, '')
    LEFT JOIN $1 c ON c.client_code = s.client_code AND (c.entered_seq < s.seq) IS NOT FALSE
    WHERE s.sheet_name = 'Bookings_Responses' AND s.submit = 'TRUE'
),
checked AS (
    SELECT *, ${template_error(t.schedule_template)} AS plan_error, CASE
        WHEN coalesce(booking_code, '') = '' THEN 'Booking code is required'
        WHEN coalesce(client_code, '') = '' THEN 'Client code is required'
        WHEN booking_price = 0 THEN 'Booking price is required'
        WHEN project_id IS NULL THEN concat('Project ', project_name, ' not found')
        WHEN unit_id IS NULL THEN concat('Unit ', unit_number, ' not found for project ', project_name)
        WHEN client_id IS NULL THEN concat('Client ', client_code, ' not found')
        WHEN length(booking_code) > 50 OR booking_price IS NULL OR agreement_threshold_amount IS NULL
            THEN 'Value too large'
        WHEN booking_code IN (SELECT booking_code FROM bookings) THEN 'Duplicate booking code'
    END AS own_error,
    coalesce(greatest((SELECT max(booking_id) FROM bookings), (SELECT max(booking_id) FROM agreements),
                      (SELECT max(booking_id) FROM payment_schedules),
                      (SELECT max(booking_id) FROM payments)), 0) AS highest_id
    FROM typed t
)
SELECT *,
       ${rising_id(seq, highest_id)} AS booking_id,
       coalesce(own_error,
                CASE WHEN seq > min(seq) FILTER (own_error IS NULL AND plan_error IS NULL)
                                OVER (PARTITION BY booking_code) THEN 'Duplicate booking code' END,
                plan_error) AS error
FROM checked
