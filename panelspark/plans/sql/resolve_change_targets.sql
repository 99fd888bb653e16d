WITH c AS (SELECT DISTINCT change_id, record_id FROM record_changes WHERE store = 'sql' AND op IN ('patch', 'delete'))
SELECT c.change_id, c.record_id, f.id IS NOT NULL AS found, f.country_id, f.year
FROM c LEFT JOIN indicator_facts f ON f.id = c.record_id
