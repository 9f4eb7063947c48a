-- Each argument is a row's status, boxed, or null without the row: ledger, old and newer export.
CASE WHEN $1 IS NULL THEN CASE WHEN $3 IS NOT NULL THEN 'added' END
     WHEN $2 IS NOT NULL AND $3 IS NULL THEN 'missing'
     WHEN $3.status IS NOT DISTINCT FROM $2.status OR $3.status IS NOT DISTINCT FROM $1.status THEN 'kept'
     WHEN $1.status IS NOT DISTINCT FROM $2.status THEN 'applied'
     ELSE 'conflict' END
