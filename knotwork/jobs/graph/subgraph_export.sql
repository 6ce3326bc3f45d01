WITH chosen AS (
    FROM graph_nodes WHERE id IN (SELECT node_id FROM node_properties WHERE key = 'tags' AND value IN ('river', 'trade'))),
edges AS (FROM graph_edges WHERE source_id IN (SELECT id FROM chosen) AND target_id IN (SELECT id FROM chosen))
SELECT n.id AS node_id, name, type,
       (SELECT count(*) FROM node_properties p WHERE p.node_id = n.id) AS property_count,
       (SELECT count(*) FROM edges WHERE source_id = n.id) AS out_edges,
       (SELECT count(*) FROM edges WHERE target_id = n.id) AS in_edges,
       content
FROM chosen n LEFT JOIN node_content c ON c.node_id = n.id
