SELECT s.type AS source_type, e.type AS edge_type, t.type AS target_type, count(*) AS edge_count,
       count(DISTINCT (source_id, target_id)) AS pair_count, count(DISTINCT source_id) AS source_count,
       count(DISTINCT target_id) AS target_count, avg(if(isfinite(weight), weight, 1)) AS mean_weight
FROM graph_edges e JOIN graph_nodes s ON s.id = source_id JOIN graph_nodes t ON t.id = target_id
GROUP BY ALL
