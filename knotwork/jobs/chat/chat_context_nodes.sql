SELECT conversation_id, node_id, count(*) AS turn_count, max(turn_idx) AS last_turn_idx, name, content
FROM (SELECT conversation_id, turn_idx, unnest(list_distinct(retrieved_node_ids)) AS node_id FROM {{recent_live_turns}})
JOIN graph_nodes ON id = node_id LEFT JOIN node_content USING (node_id)
GROUP BY ALL
