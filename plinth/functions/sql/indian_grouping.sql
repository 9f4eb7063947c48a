-- The digits of a whole number from 0 up, with a comma before the last three and then every two.
CASE WHEN $1 < 1000 THEN CAST($1 AS VARCHAR)
     ELSE ltrim(reverse(regexp_replace(reverse(CAST($1 // 1000 AS VARCHAR)), '(\d\d)', '\1,', 'g')), ',')
          || ',' || right(CAST($1 AS VARCHAR), 3) END
