WITH searches AS MATERIALIZED (FROM {{usable_requests}} WHERE kind = 'vector'),
writes AS MATERIALIZED (FROM {{valid_writes}} WHERE {{embedding_is_usable}})
SELECT request_id, write_id, node_id, round(list_cosine_similarity(query_vector, embedding::DOUBLE[]), 6) AS score
FROM searches JOIN writes ON {{in_requested_scope}}
WHERE score >= 0.75
