WITH pairs AS {{neighbor_pairs}},
degree AS (SELECT node, count(*) AS neighbors FROM pairs GROUP BY node),
upward AS (
    SELECT p.* FROM pairs p JOIN degree a ON a.node = p.node JOIN degree b ON b.node = p.other
    WHERE (a.neighbors, a.node) < (b.neighbors, b.node)),
corners AS (
    SELECT unnest([a.node, a.other, b.other]) AS node
    FROM upward a JOIN upward b ON b.node = a.other SEMI JOIN upward c ON c.node = a.node AND c.other = b.other)
SELECT id AS node_id, coalesce(neighbors, 0) AS neighbor_count, coalesce(found, 0) AS triangles,
       if(neighbors > 1, triangles / (neighbors * (neighbors - 1) / 2), 0) AS clustering
FROM graph_nodes LEFT JOIN degree d ON d.node = id
LEFT JOIN (SELECT node, count(*) AS found FROM corners GROUP BY node) c ON c.node = id
