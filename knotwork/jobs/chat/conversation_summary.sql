SELECT conversation_id, count(*) AS turn_count, count(*) FILTER (role = 'assistant') AS assistant_turns,
       count(*) FILTER (role <> 'assistant') AS user_turns, count(*) FILTER {{is_live_at_export}} AS live_turns,
       coalesce(sum(length(content)), 0)::BIGINT AS content_chars,
       len(list_distinct(flatten(list(coalesce(retrieved_node_ids, []))))) AS distinct_nodes,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM chat_turns GROUP BY conversation_id
