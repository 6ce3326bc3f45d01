WITH pairs AS {{neighbor_pairs}},
degree AS (SELECT node, count(*) AS neighbors FROM pairs GROUP BY node),
seen AS MATERIALIZED (SELECT node, other FROM pairs JOIN degree USING (node) WHERE neighbors <= 100),
witnessed AS (
    SELECT a.other AS source_id, b.other AS target_id, count(*) AS witness_count
    FROM seen a JOIN seen b ON a.node = b.node AND a.other < b.other GROUP BY ALL HAVING count(*) >= 4)
SELECT w.*, witness_count / (s.neighbors + t.neighbors - witness_count) AS score
FROM witnessed w JOIN degree s ON s.node = source_id JOIN degree t ON t.node = target_id
ANTI JOIN pairs p ON p.node = source_id AND p.other = target_id
