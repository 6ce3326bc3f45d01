WITH hits AS (
    SELECT request_id, node_id AS via_id, round(list_cosine_similarity(query_vector, embedding), 6) AS score
    FROM {{usable_requests}}, {{current_vectors}}
    WHERE kind = 'hybrid' AND node_id IN (SELECT id FROM graph_nodes)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, node_id) <= 5),
reached AS (
    SELECT request_id, via_id AS node_id, 0 AS hops, via_id, score FROM hits
    UNION ALL
    SELECT request_id, other, 1, via_id, score FROM hits JOIN {{neighbor_pairs}} ON node = via_id)
FROM reached QUALIFY row_number() OVER (PARTITION BY request_id, node_id ORDER BY hops, score DESC, via_id) = 1
