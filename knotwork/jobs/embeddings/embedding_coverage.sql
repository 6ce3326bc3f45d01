SELECT v.embedding_model, v.embedding_version, type AS node_type, count(DISTINCT id) AS node_count,
       count(DISTINCT e.node_id) AS embedded_nodes,
       count(DISTINCT e.node_id) FILTER (embedding_hash = sha256(content)[:16]) AS current_nodes,
       embedded_nodes / node_count AS embedded_share
FROM (SELECT DISTINCT embedding_model, embedding_version FROM node_embeddings) v
JOIN graph_nodes ON true
LEFT JOIN node_content c ON c.node_id = id
LEFT JOIN {{usable_embeddings}} e
    ON e.node_id = id AND e.embedding_model = v.embedding_model AND e.embedding_version = v.embedding_version
GROUP BY v.embedding_model, v.embedding_version, type
