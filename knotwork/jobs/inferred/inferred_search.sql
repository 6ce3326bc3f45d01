WITH scored AS (
    SELECT request_id, top_k, source_id, target_id, type,
           round(list_cosine_similarity(query_vector, embedding::DOUBLE[]), 6) AS score
    FROM {{usable_requests}}, {{stored_inferred_edges}} WHERE kind = 'vector' AND {{embedding_is_usable}})
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, source_id, target_id)::INT AS hit_rank,
       source_id, target_id, type, score
FROM scored QUALIFY hit_rank <= top_k
