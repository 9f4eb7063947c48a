SELECT *, CAST(${percent(available_units, total_units)} AS DECIMAL(5, 2)) AS available_percent
FROM (
    SELECT project_id, block_code, project_name, count(*) AS total_units,
           count(*) FILTER (units.status = 'Available') AS available_units,
           count(*) FILTER (units.status = 'Sold') AS sold_units
    FROM units
    JOIN projects USING (project_id)
    GROUP BY ALL
)
