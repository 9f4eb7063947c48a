-- Aggregate: the first value by client_id that is not blank, else the first record's own.
coalesce(first($1 ORDER BY client_id) FILTER (CAST($1 AS VARCHAR) <> ''), first($1 ORDER BY client_id))
