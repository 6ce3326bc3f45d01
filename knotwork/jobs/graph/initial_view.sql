WITH oldest AS (FROM graph_nodes ORDER BY created_at NULLS LAST, id LIMIT 100)
SELECT 'node' AS element_kind, id, name, type, NULL AS source_id, NULL AS target_id, NULL AS weight FROM oldest
UNION ALL
SELECT 'edge', id, NULL, type, source_id, target_id, weight
FROM graph_edges WHERE source_id IN (SELECT id FROM oldest) AND target_id IN (SELECT id FROM oldest)
