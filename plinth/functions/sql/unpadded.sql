-- Text without spaces, tabs, line breaks and no-break spaces at either end.
trim($1, ' ' || chr(9) || chr(10) || chr(13) || chr(160))
