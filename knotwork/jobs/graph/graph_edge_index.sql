WITH deleted AS (
    SELECT id FROM graph_nodes
    WHERE id IN (SELECT node_id FROM node_properties WHERE key = 'status' AND value IN ('retired', 'draft')))
SELECT node AS node_id, id AS edge_id, direction, other AS other_id, type, weight
FROM {{edge_arcs}} WHERE node NOT IN (FROM deleted) AND other NOT IN (FROM deleted)
