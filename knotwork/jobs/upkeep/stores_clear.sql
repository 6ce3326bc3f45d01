SELECT 'embeddings' AS store_name, count(*) AS rows_before, 0 AS rows_after FROM node_embeddings
UNION ALL
SELECT 'inferred_edges', count(*), 0 FROM {{stored_inferred_edges}}
UNION ALL
SELECT 'cache:' || cache_name, count(*), count(*) FILTER (cache_name <> 'llm') FROM cache_entries GROUP BY cache_name
