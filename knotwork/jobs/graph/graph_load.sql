WITH nodes AS (SELECT *, length(id) > 255 OR length(name) > 500 OR length(type) > 100 AS too_long FROM graph_nodes),
loaded AS (SELECT id FROM nodes WHERE NOT too_long),
checked (table_name, too_long, orphan, bad_json, has_null) AS (
    SELECT 'graph_nodes', too_long, false, false, created_at IS NULL OR updated_at IS NULL FROM nodes
    UNION ALL
    SELECT 'graph_edges', greatest(length(id), length(source_id), length(target_id)) > 255 OR length(type) > 100,
           source_id NOT IN (FROM loaded) OR target_id NOT IN (FROM loaded), false, weight IS NULL OR created_at IS NULL
    FROM graph_edges
    UNION ALL
    SELECT 'node_properties', greatest(length(node_id), length(key)) > 255 OR length(value_type) > 50,
           node_id NOT IN (FROM loaded), value_type = 'json' AND {{json_type_of_text}} = 'malformed', value_type IS NULL
    FROM (SELECT *, value AS text FROM node_properties)
    UNION ALL
    SELECT 'node_content', length(node_id) > 255 OR length(content_type) > 50, node_id NOT IN (FROM loaded),
           metadata <> '' AND json_type = 'malformed', content_type IS NULL OR updated_at IS NULL
    FROM {{typed_content}}),
judged AS (
    SELECT *, CASE WHEN too_long THEN 'too_long' WHEN orphan THEN 'orphan' WHEN bad_json THEN 'bad_json'
                   ELSE 'loaded' END AS outcome
    FROM checked)
SELECT table_name, outcome, count(*) AS row_count, count(*) FILTER (outcome = 'loaded' AND has_null) AS defaulted_rows
FROM judged GROUP BY ALL
