-- A hand-typed amount: 0 without a number, null if it is too large.
TRY_CAST(round(TRY_CAST(coalesce(${leading_number($1)}, '0') AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2))
