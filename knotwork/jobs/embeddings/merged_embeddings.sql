-- The embedding store after all valid writes.
WITH last_write AS (
    FROM {{valid_writes}}
    QUALIFY write_id = max(write_id) OVER (PARTITION BY node_id, embedding_model, embedding_version, embedding_hash))
SELECT node_id, embedding_model, embedding_version, embedding_hash,
       if(write_id IS NULL, s.embedding, w.embedding) AS embedding,
       if(write_id IS NULL, s.generated_at, w.generated_at) AS generated_at,
       CASE WHEN write_id IS NULL THEN 'kept' WHEN s.node_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
       write_id AS last_write_id
FROM node_embeddings s FULL JOIN last_write w USING (node_id, embedding_model, embedding_version, embedding_hash)
