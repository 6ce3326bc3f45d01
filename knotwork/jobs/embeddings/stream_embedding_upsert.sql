SELECT * EXCLUDE (outcome) FROM {{merged_embeddings}}
