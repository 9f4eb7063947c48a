-- Text without Unicode white space at either end.
regexp_replace($1, '^[\s\x0B\x{85}\p{Z}\x{FEFF}]+|[\s\x0B\x{85}\p{Z}\x{FEFF}]+$', '', 'g')
