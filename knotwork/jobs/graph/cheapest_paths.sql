WITH RECURSIVE arcs AS (
    SELECT node, other, coalesce(weight, 1) AS step_cost FROM {{edge_arcs}} WHERE isfinite(step_cost) AND step_cost >= 0),
walk (request_id, to_id, node, hops, cost) AS (
    SELECT request_id, to_id, node_id, 0, 0::DOUBLE FROM read_requests WHERE kind = 'path' AND node_id <> to_id
    UNION ALL
    SELECT request_id, to_id, other, hops + 1, min(cost + step_cost)
    FROM walk JOIN arcs USING (node) WHERE hops < 20 GROUP BY ALL)
SELECT request_id, min(cost) AS total_cost FROM walk WHERE node = to_id GROUP BY ALL
