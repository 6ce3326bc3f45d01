WITH scored AS (
    SELECT *, round(list_cosine_similarity(query_vector, embedding), 6) AS score
    FROM {{usable_requests}} JOIN {{usable_embeddings}} ON {{in_requested_scope}} WHERE kind = 'vector')
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY score DESC, node_id, embedding_model, embedding_version, embedding_hash)::INT AS hit_rank,
       node_id, embedding_model, embedding_version, embedding_hash, score
FROM scored QUALIFY hit_rank <= top_k
