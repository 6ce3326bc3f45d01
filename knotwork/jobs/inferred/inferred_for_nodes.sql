WITH stored AS {{stored_inferred_edges}},
seen AS (
    SELECT source_id AS node_id, target_id AS other_id, if(source_id = target_id, 'loop', 'out') AS direction, type, score
    FROM stored
    UNION ALL
    SELECT target_id, source_id, 'in', type, score FROM stored WHERE source_id <> target_id)
FROM seen WHERE node_id IN (SELECT id FROM graph_nodes)
