SELECT c.node_id, sha256(content)[:16] AS content_hash,
       CASE WHEN bool_or(embedding_hash = sha256(content)[:16]) THEN 'unusable'
            WHEN count(embedding_hash) > 0 THEN 'stale' ELSE 'missing' END AS reason,
       length(content) AS content_chars
FROM node_content c
LEFT JOIN node_embeddings e ON e.node_id = c.node_id AND embedding_model = 'velt-base' AND embedding_version = '2'
WHERE c.node_id IN (SELECT id FROM graph_nodes)
GROUP BY c.node_id, content
HAVING count(*) FILTER (embedding_hash = sha256(content)[:16] AND {{embedding_is_usable}}) = 0
