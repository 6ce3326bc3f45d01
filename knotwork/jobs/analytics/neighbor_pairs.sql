-- Each ordered pair of different nodes that some edge joins in either direction.
SELECT DISTINCT node, other FROM {{edge_arcs}}
WHERE node <> other AND node IN (SELECT id FROM graph_nodes) AND other IN (SELECT id FROM graph_nodes)
