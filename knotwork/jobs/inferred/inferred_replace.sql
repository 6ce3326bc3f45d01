SELECT sha256(concat_ws(':', length(source_id), source_id, target_id)) AS id, source_id, target_id, type, score,
       coalesce(source_list, []) AS sources, reasoning, embedding, embedding_model, embedding_version, embedding_hash
FROM {{stored_inferred_edges}} JOIN {{parse_text_arrays}} USING (seq)
