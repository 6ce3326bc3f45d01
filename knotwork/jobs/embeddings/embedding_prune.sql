SELECT node_id, embedding_model, embedding_version, embedding_hash,
       CASE WHEN node_id NOT IN (SELECT id FROM graph_nodes) THEN 'orphan'
            WHEN embedding_hash <> sha256(content)[:16] THEN 'stale' ELSE 'kept' END AS outcome
FROM node_embeddings LEFT JOIN node_content USING (node_id)
