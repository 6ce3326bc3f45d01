WITH RECURSIVE loaded AS (FROM graph_nodes WHERE length(id) <= 255 AND length(name) <= 500 AND length(type) <= 100),
retired AS (
    SELECT node_id FROM node_properties
    WHERE key = 'status' AND value = 'retired' AND coalesce(value_type <> 'json' AND length(value_type) <= 50, true)),
nodes AS (
    SELECT 'loaded' AS stage, id AS node, name FROM loaded
    UNION ALL
    SELECT 'deleted', id, name FROM loaded WHERE id NOT IN (FROM retired)),
arcs AS (
    SELECT stage, a.node, other FROM {{edge_arcs}} a JOIN nodes n ON n.node = other
    WHERE length(id) <= 255 AND length(type) <= 100),
walk AS (
    SELECT stage, request_id, depth, node, distance FROM {{neighborhood_starts}} JOIN nodes USING (node)
    UNION
    SELECT stage, request_id, depth, other, distance + 1 FROM walk JOIN arcs USING (stage, node)
    WHERE distance < least(depth, (SELECT count(*) FROM loaded)))
SELECT stage, request_id, node AS node_id, name, min(distance) AS distance
FROM walk JOIN nodes USING (stage, node) GROUP BY ALL
