WITH scored AS (
    SELECT request_id, node_id, round(list_cosine_similarity(query_vector, embedding), 6) AS score
    FROM {{usable_requests}}, {{usable_embeddings}} WHERE kind = 'vector')
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, node_id)::INT AS hit_rank, node_id, score
FROM scored QUALIFY hit_rank <= 25
