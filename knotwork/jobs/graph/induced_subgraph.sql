WITH chosen AS (SELECT id FROM graph_nodes WHERE type IN ('person', 'group', 'topic'))
SELECT id AS edge_id, source_id, target_id, type, weight
FROM graph_edges WHERE source_id IN (FROM chosen) AND target_id IN (FROM chosen)
