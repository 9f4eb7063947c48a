WITH RECURSIVE tidy AS (
    SELECT client_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           lower(${unpadded(email)}) AS mail, upper(${unpadded(id_number)}) AS paper
    FROM buyers
),
held AS (
    SELECT * FROM (
        SELECT client_id, 'phone ' || right(digits, 10) AS clue FROM tidy WHERE length(digits) >= 10
        UNION ALL SELECT client_id, 'mail ' || mail FROM tidy WHERE contains(mail, '@')
        UNION ALL SELECT client_id, 'paper ' || paper FROM tidy WHERE length(paper) >= 6
    )
    QUALIFY count(*) OVER (PARTITION BY clue) <= 10
),
links AS MATERIALIZED (SELECT x.client_id AS a, y.client_id AS b FROM held x JOIN held y USING (clue)),
reach AS (
    SELECT client_id, client_id AS other FROM buyers
    UNION
    SELECT r.client_id, l.b FROM reach r JOIN links l ON l.a = r.other
)
SELECT client_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY client_id
