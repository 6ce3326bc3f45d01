-- Each edge as seen from each of its ends; a self-loop once.
SELECT source_id AS node, target_id AS other, if(source_id = target_id, 'loop', 'out') AS direction, id, type, weight
FROM graph_edges
UNION ALL
SELECT target_id, source_id, 'in', id, type, weight FROM graph_edges WHERE source_id <> target_id
