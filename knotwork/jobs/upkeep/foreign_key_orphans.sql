WITH mentions (table_name, column_name, missing_id) AS (
    SELECT 'graph_edges', 'source_id', source_id FROM graph_edges
    UNION ALL SELECT 'graph_edges', 'target_id', target_id FROM graph_edges
    UNION ALL SELECT 'node_properties', 'node_id', node_id FROM node_properties
    UNION ALL SELECT 'node_content', 'node_id', node_id FROM node_content)
SELECT *, count(*) AS row_count FROM mentions WHERE missing_id NOT IN (SELECT id FROM graph_nodes) GROUP BY ALL
