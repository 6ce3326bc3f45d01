WITH stored AS {{stored_inferred_edges}},
mentions (reference_kind, missing_id) AS (
    SELECT 'embedding', node_id FROM node_embeddings
    UNION ALL SELECT 'inferred_source', source_id FROM stored
    UNION ALL SELECT 'inferred_target', target_id FROM stored
    UNION ALL SELECT 'chat', node_id FROM {{turn_citations}})
SELECT *, count(*) AS row_count FROM mentions WHERE missing_id NOT IN (SELECT id FROM graph_nodes) GROUP BY ALL
