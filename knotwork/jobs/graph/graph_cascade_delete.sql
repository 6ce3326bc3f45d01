WITH retired AS (
    SELECT id FROM graph_nodes WHERE id IN (SELECT node_id FROM node_properties WHERE key = 'status' AND value = 'retired')),
remaining (table_name, record_id) AS (
    SELECT 'graph_nodes', id FROM graph_nodes WHERE id NOT IN (FROM retired)
    UNION ALL
    SELECT 'graph_edges', id FROM graph_edges WHERE source_id NOT IN (FROM retired) AND target_id NOT IN (FROM retired)
    UNION ALL SELECT 'node_properties', node_id FROM node_properties WHERE node_id NOT IN (FROM retired)
    UNION ALL SELECT 'node_content', node_id FROM node_content WHERE node_id NOT IN (FROM retired))
SELECT table_name, record_id, count(*) AS row_count FROM remaining GROUP BY ALL
