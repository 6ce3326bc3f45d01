SELECT source_id, target_id, type, score, sources, reasoning FROM {{inferred_replace}}
