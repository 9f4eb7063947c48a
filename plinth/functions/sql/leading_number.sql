-- The text of the number that a cell starts with, or null.
nullif(regexp_extract(replace($1, ',', ''),
    '^[\s\x0B\x{85}\p{Z}\x{FEFF}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1), '')
