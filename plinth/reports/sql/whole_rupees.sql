-- An amount rounded to whole rupees, in Indian digit grouping.
concat(CASE WHEN round($1) < 0 THEN '-' END, ${indian_grouping(CAST(abs(round($1)) AS HUGEINT))})
