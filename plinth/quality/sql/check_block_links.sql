SELECT 'blocks' AS table_name, block_id AS row_key, 'project_id' AS rule, project_id, block_code
FROM blocks ANTI JOIN projects USING (project_id)
UNION ALL
SELECT 'units', unit_id, 'project_id,block_code', project_id, block_code
FROM units ANTI JOIN blocks USING (project_id, block_code)
