SELECT source_id, target_id, type, score, reasoning
FROM {{stored_inferred_edges}} SEMI JOIN graph_edges USING (source_id, target_id)
