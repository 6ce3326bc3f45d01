-- Each turn with each distinct, non-null id that it retrieved.
SELECT *, unnest(list_distinct(retrieved_node_ids)) AS node_id FROM chat_turns
