WITH RECURSIVE stored AS {{stored_inferred_edges}},
arcs AS (
    SELECT node, other, true AS is_explicit FROM {{edge_arcs}}
    UNION ALL SELECT source_id, target_id, false FROM stored
    UNION ALL SELECT target_id, source_id, false FROM stored),
walk AS (
    SELECT *, true AS all_explicit FROM {{neighborhood_starts}}
    UNION
    SELECT request_id, depth, other, distance + 1, all_explicit AND is_explicit FROM walk JOIN arcs USING (node)
    WHERE distance < least(depth, (SELECT count(DISTINCT node) FROM arcs)))
SELECT request_id, id AS node_id, min(distance) AS distance, min(distance) FILTER (all_explicit) AS explicit_distance
FROM walk JOIN graph_nodes ON id = node GROUP BY ALL
