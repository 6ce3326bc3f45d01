SELECT 'conversations' AS store_name, [conversation_id, turn_no::VARCHAR] AS record_key, role, content AS text_value,
       NULL::FLOAT[] AS embedding, expires_at
FROM {{chat_apply_calls}}
UNION ALL
SELECT 'cache', [cache_name, key], NULL, value, NULL, expires_at FROM {{cache_apply_calls}}
UNION ALL
SELECT 'embeddings', [node_id, embedding_model, embedding_version, embedding_hash], NULL, NULL, embedding, NULL
FROM {{embedding_upsert}}
