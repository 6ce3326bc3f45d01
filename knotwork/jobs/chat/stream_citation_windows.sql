SELECT time_bucket(INTERVAL 1 HOUR, c.created_at) AS hour_start, node_id, type AS node_type, count(*) AS turn_count,
       count(DISTINCT conversation_id) AS conversation_count
FROM (SELECT *, unnest(list_distinct(retrieved_node_ids)) AS node_id FROM {{appended_turns}}) c
LEFT JOIN graph_nodes ON id = node_id
GROUP BY ALL
