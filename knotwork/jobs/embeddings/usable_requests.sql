-- The requests with a usable query vector. The list is rebuilt, or DuckDB's cosine would see nulls of dropped rows.
SELECT * EXCLUDE (embedding, node_id) REPLACE (list_filter(embedding, lambda number: number IS NOT NULL) AS query_vector)
FROM (SELECT *, query_vector::DOUBLE[] AS embedding FROM read_requests) WHERE {{embedding_is_usable}}
