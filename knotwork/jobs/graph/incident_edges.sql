SELECT node AS node_id, id AS edge_id, direction, other AS other_id, type, weight
FROM {{edge_arcs}} WHERE node IN (SELECT c.node_id FROM {{turn_citations}} c)
