SELECT node_id, embedding_model, embedding_version, embedding_hash, row_number() OVER revisions::INT AS revision_no,
       lag(embedding_hash) OVER revisions AS previous_hash,
       round(list_cosine_similarity(embedding, lag(embedding) OVER revisions), 6) AS score
FROM {{usable_embeddings}}
WINDOW revisions AS (
    PARTITION BY node_id, embedding_model, embedding_version ORDER BY generated_at NULLS FIRST, embedding_hash)
QUALIFY revision_no > 1
