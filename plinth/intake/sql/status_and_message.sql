-- The two log columns for an error that may be null.
CASE WHEN $1 IS NULL THEN 'SUCCESS' ELSE 'ERROR' END AS status,
coalesce($1, 'Row inserted successfully') AS message
