SELECT n.id AS node_id, count(*) FILTER (direction <> 'in') AS out_edges, count(*) FILTER (direction <> 'out') AS in_edges,
       count(direction) AS incident_edges, count(DISTINCT other) FILTER (other <> node) AS neighbor_count,
       round(coalesce(sum(if(isfinite(weight), weight, 1)) FILTER (node IS NOT NULL), 0), 6) AS total_weight
FROM graph_nodes n LEFT JOIN {{edge_arcs}} ON node = n.id
GROUP BY n.id
