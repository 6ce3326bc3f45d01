WITH records AS (
    SELECT 'embeddings' AS store_name, [node_id, embedding_model, embedding_version, embedding_hash] AS record_key, *
    FROM node_embeddings
    UNION ALL BY NAME
    SELECT 'inferred_edges' AS store_name, [source_id, target_id] AS record_key, type, reasoning AS text_value, score,
           coalesce(source_list, []) AS sources, embedding
    FROM {{stored_inferred_edges}} JOIN {{parse_text_arrays}} USING (seq)
    UNION ALL BY NAME
    SELECT 'conversations' AS store_name, [conversation_id, turn_idx::VARCHAR] AS record_key, content AS text_value, *
    FROM chat_turns
    UNION ALL BY NAME
    SELECT 'cache' AS store_name, [cache_name, key] AS record_key, value AS text_value, * FROM cache_entries)
SELECT store_name, record_key, type, role, text_value, score, sources, embedding, retrieved_node_ids,
       created_at, expires_at, generated_at
FROM records WHERE embedding IS NULL OR {{embedding_is_well_formed}}
