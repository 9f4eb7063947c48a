-- The rows of table $1, keyed by $2, whose link $3 to table $4 fails. They match where $5 holds.
SELECT '$1' AS table_name, c.$2 AS row_key, '$3' AS rule,
       CASE WHEN EXISTS (FROM $4 p WHERE $5) THEN 'quarantined' ELSE 'missing' END AS cause
FROM $1 c
WHERE NOT EXISTS (FROM sound_$4 p WHERE $5)
