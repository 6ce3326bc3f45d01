WITH stored AS (
    SELECT node_id, embedding_model, embedding_version, embedding_hash,
           list_filter(embedding::DOUBLE[], lambda number: number IS NOT NULL) AS vector
    FROM {{merged_embeddings}} LEFT JOIN node_content USING (node_id)
    WHERE node_id IN (SELECT id FROM graph_nodes) AND coalesce(embedding_hash = sha256(content)[:16], true)
        AND {{embedding_is_usable}}),
scored AS (
    SELECT request_id, stored.* EXCLUDE (vector), round(list_cosine_similarity(query_vector, vector), 6) AS score
    FROM {{usable_requests}}, stored WHERE kind = 'vector')
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY score DESC, node_id, embedding_model, embedding_version, embedding_hash)::INT AS hit_rank,
       * EXCLUDE (request_id)
FROM scored QUALIFY hit_rank <= 25
