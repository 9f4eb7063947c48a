-- An amount in a JSON payload: null unless all of the text is a number that fits.
CASE WHEN regexp_full_match($1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN ${read_money($1)} END
