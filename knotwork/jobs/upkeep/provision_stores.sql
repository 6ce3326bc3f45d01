SELECT 'kg_embeddings' AS table_name,
       ['embedding', 'embedding_hash', 'embedding_model', 'embedding_version', 'generated_at', 'node_id'] AS column_names,
       count(*) AS row_count
FROM node_embeddings WHERE embedding IS NULL OR {{embedding_is_well_formed}}
UNION ALL
SELECT 'kg_inferred_edges', ['embedding', 'embedding_hash', 'embedding_model', 'embedding_version', 'id', 'reasoning',
                             'score', 'source_id', 'sources', 'target_id', 'type'], 0
UNION ALL
SELECT 'kg_conversations',
       ['content', 'conversation_id', 'created_at', 'expires_at', 'retrieved_node_ids', 'role', 'turn_idx'], count(*)
FROM chat_turns
UNION ALL
SELECT 'kg_cache', ['cache_name', 'expires_at', 'key', 'value'], count(*) FROM cache_entries
