-- A hand-typed yyyy-MM-dd or M/d/yyyy day, or null.
CASE WHEN regexp_full_match(${trimmed($1)}, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
     THEN CAST(try_strptime(${trimmed($1)}, ['%Y-%m-%d', '%m/%d/%Y']) AS DATE) END
