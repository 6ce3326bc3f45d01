WITH stages (stage, run_no, kept_from) AS (
    SELECT 'loaded', min(run_no), TIMESTAMPTZ '-infinity' FROM inferred_edge_runs
    UNION ALL
    SELECT 'maintained', max(run_no), TIMESTAMPTZ '2026-03-01 00:00:00+00' FROM inferred_edge_runs),
stored (stage, table_name, owner_id, text) AS (
    SELECT 'loaded', 'kg_embeddings', node_id, '' FROM node_embeddings
    WHERE embedding IS NULL OR {{embedding_is_well_formed}}
    UNION ALL
    (SELECT stage, 'kg_inferred_edges', source_id, reasoning FROM inferred_edge_runs JOIN stages USING (run_no)
     QUALIFY row_number() OVER (PARTITION BY stage, source_id, target_id ORDER BY seq DESC) = 1)
    UNION ALL
    SELECT stage, 'kg_conversations', conversation_id, content FROM chat_turns, stages
    WHERE expires_at IS NULL OR expires_at >= kept_from
    UNION ALL
    SELECT stage, 'kg_cache', cache_name, value FROM cache_entries, stages
    WHERE expires_at IS NULL OR expires_at >= kept_from)
SELECT stage, table_name, owner_id, count(*) AS row_count, coalesce(sum(strlen(text)), 0)::BIGINT AS text_bytes
FROM stored GROUP BY ALL
