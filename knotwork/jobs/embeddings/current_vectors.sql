-- Each id's newest usable vector of the current model.
SELECT node_id, embedding FROM {{usable_embeddings}} WHERE embedding_model = 'velt-base' AND embedding_version = '2'
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY generated_at DESC NULLS LAST, embedding_hash DESC) = 1
