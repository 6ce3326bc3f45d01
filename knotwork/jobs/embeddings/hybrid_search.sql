WITH scored AS (
    SELECT request_id, top_k, node_id, round(list_cosine_similarity(query_vector, embedding), 6) AS score
    FROM {{usable_requests}} r JOIN {{request_matches}} USING (request_id) JOIN {{current_vectors}} USING (node_id)
    WHERE r.kind = 'hybrid')
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, node_id)::INT AS hit_rank, node_id, score
FROM scored QUALIFY hit_rank <= top_k
