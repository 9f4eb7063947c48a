SELECT status, count(*) AS unit_count FROM units GROUP BY ALL
