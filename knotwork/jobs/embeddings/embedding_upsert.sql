SELECT * EXCLUDE (last_write_id) FROM {{merged_embeddings}}
