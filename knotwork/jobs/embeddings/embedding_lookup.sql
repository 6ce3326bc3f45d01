WITH asked AS (
    SELECT DISTINCT node_id, embedding_model, embedding_version, embedding_hash FROM embedding_writes
    WHERE node_id || embedding_model || embedding_version || embedding_hash IS NOT NULL)
SELECT asked.*, s.node_id IS NOT NULL AS is_found, if(is_found, coalesce(s.embedding, []), NULL) AS embedding, generated_at
FROM asked LEFT JOIN node_embeddings s USING (node_id, embedding_model, embedding_version, embedding_hash)
