WITH scored AS (
    SELECT request_id, top_k, node_id, max(round(list_cosine_similarity(query_vector, embedding), 6)) AS score
    FROM {{usable_requests}} JOIN {{usable_embeddings}} ON {{in_requested_scope}} WHERE kind = 'vector' GROUP BY ALL)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id)::INT AS hit_rank, id AS node_id,
       score, name, type, content, if(content IS NULL, NULL, coalesce(content_type, 'markdown')) AS content_type
FROM scored s JOIN graph_nodes ON id = s.node_id LEFT JOIN node_content c ON c.node_id = id
QUALIFY hit_rank <= top_k
