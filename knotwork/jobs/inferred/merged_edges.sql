SELECT 'explicit' AS origin, id AS edge_id, source_id, target_id, type, coalesce(weight, 1) AS weight FROM graph_edges
UNION ALL
SELECT 'inferred', NULL, source_id, target_id, type, score::DOUBLE
FROM {{stored_inferred_edges}} ANTI JOIN (SELECT node, other FROM {{edge_arcs}}) ON node = source_id AND other = target_id
WHERE isfinite(score) AND score >= 0.5 AND source_id <> target_id
    AND source_id IN (SELECT id FROM graph_nodes) AND target_id IN (SELECT id FROM graph_nodes)
