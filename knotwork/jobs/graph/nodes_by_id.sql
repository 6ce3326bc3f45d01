WITH asked AS (FROM graph_nodes WHERE id IN (SELECT node_id FROM {{turn_citations}})),
attribute (node_id, key, source, value_type, value) AS (
    SELECT id, 'name', 0, 'string', name FROM asked
    UNION ALL SELECT id, 'type', 0, 'string', type FROM asked
    UNION ALL SELECT node_id, key, 1, coalesce(value_type, 'string'), value FROM node_properties JOIN asked ON id = node_id)
SELECT node_id, key,
       row_number() OVER (PARTITION BY node_id, key ORDER BY source, value_type, value NULLS FIRST)::INT AS value_no,
       value_type, value, count(*) OVER (PARTITION BY node_id, key) > 1 AS is_repeated
FROM attribute
