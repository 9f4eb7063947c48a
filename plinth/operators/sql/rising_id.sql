-- The id of a new row: its place by the first argument, counted up from the second.
($2 + row_number() OVER (ORDER BY $1))
