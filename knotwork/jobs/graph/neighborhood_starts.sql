-- The start and whole-number depth of each neighbourhood request.
SELECT request_id, if(isnan(max_depth), 1, greatest(floor(max_depth), 1)) AS depth, node_id AS node, 0 AS distance
FROM read_requests WHERE kind = 'neighbors' AND node_id IS NOT NULL
