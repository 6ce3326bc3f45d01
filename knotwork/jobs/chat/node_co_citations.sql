WITH cited AS (SELECT conversation_id, turn_idx, node_id FROM {{turn_citations}} JOIN graph_nodes ON id = node_id)
SELECT a.node_id AS source_id, b.node_id AS target_id, count(*) AS turn_count,
       count(DISTINCT conversation_id) AS conversation_count, count(node) > 0 AS is_linked
FROM cited a JOIN cited b USING (conversation_id, turn_idx)
LEFT JOIN {{neighbor_pairs}} ON node = a.node_id AND other = b.node_id
WHERE a.node_id < b.node_id
GROUP BY ALL HAVING conversation_count >= 2
