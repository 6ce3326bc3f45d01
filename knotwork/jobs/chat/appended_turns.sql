-- The turn that each valid append adds, with its call's id as turn_idx.
SELECT DISTINCT conversation_id, call_id AS turn_idx, role, content,
       if(len(retrieved_node_ids) > 0, retrieved_node_ids, NULL) AS retrieved_node_ids,
       called_at AS created_at, called_at + INTERVAL 86400 SECONDS AS expires_at
FROM chat_calls WHERE op = 'append' AND conversation_id || role || content IS NOT NULL
