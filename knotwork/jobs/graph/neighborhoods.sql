WITH RECURSIVE arcs AS {{edge_arcs}},
walk AS (
    FROM {{neighborhood_starts}}
    UNION
    SELECT request_id, depth, other, distance + 1 FROM walk JOIN arcs USING (node)
    WHERE distance < least(depth, (SELECT count(DISTINCT node) FROM arcs))),
reached AS (SELECT request_id, depth, node, min(distance) AS distance FROM walk GROUP BY ALL)
SELECT request_id, 'node' AS element_kind, id, type, distance FROM reached JOIN graph_nodes ON id = node
UNION ALL
SELECT request_id, 'edge', id, type, min(distance) FROM reached JOIN arcs USING (node) WHERE distance < depth GROUP BY ALL
