SELECT conversation_id, row_number() OVER (PARTITION BY conversation_id ORDER BY turn_idx)::INT AS turn_no, turn_idx,
       if(role = 'assistant', role, 'user') AS role, coalesce(content, '') AS content, {{created_at_ms}} AS timestamp_ms,
       if(len(retrieved_node_ids) > 0, retrieved_node_ids, NULL) AS retrieved_node_ids
FROM {{recent_live_turns}}
