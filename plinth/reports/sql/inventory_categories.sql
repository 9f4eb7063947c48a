SELECT CASE WHEN status IN ('Available', 'Sold') THEN status
            WHEN status IN ('Hold', 'Reserved') THEN 'Reserved'
            WHEN status IN ('Ready for Agreement', 'Payment Collection') THEN 'Booked' END AS category,
       count(*) AS unit_count, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22, 2)) AS list_value
FROM units
GROUP BY ALL
