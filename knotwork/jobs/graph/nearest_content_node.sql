WITH RECURSIVE walk (node, distance, origin) AS (
    SELECT id, 0, id FROM graph_nodes JOIN node_content ON node_id = id WHERE content <> ''
    UNION ALL
    SELECT other, distance + 1, min(origin) FROM walk JOIN {{edge_arcs}} USING (node) WHERE distance < 20 GROUP BY ALL)
SELECT id AS node_id, arg_min(origin, distance) AS content_node_id, min(distance) AS distance
FROM graph_nodes LEFT JOIN walk ON node = id GROUP BY id
