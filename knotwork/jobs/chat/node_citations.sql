SELECT id AS node_id, count(turn_idx) AS turn_count, count(DISTINCT conversation_id) AS conversation_count,
       count(*) FILTER (retrieved_node_ids[1] = id) AS first_place_count, max(c.created_at) AS last_cited_at,
       id IN (SELECT t.node_id FROM node_content t) AS has_content
FROM graph_nodes LEFT JOIN {{turn_citations}} c ON c.node_id = id
GROUP BY id
