WITH RECURSIVE links AS (
    SELECT source_id, target_id, w / sum(w) OVER (PARTITION BY source_id) AS share
    FROM (SELECT *, coalesce(weight, 1) AS w FROM graph_edges)
    WHERE isfinite(w) AND w > 0 AND source_id IN (SELECT id FROM graph_nodes) AND target_id IN (SELECT id FROM graph_nodes)),
ranks (step, node_id, is_dead_end, pagerank) AS (
    SELECT 0, id, id NOT IN (SELECT source_id FROM links), 1 / count(*) OVER () FROM graph_nodes
    UNION ALL
    SELECT step + 1, node_id, is_dead_end,
           (0.15 + 0.85 * sum(if(is_dead_end, pagerank, 0)) OVER ()) / count(*) OVER () + 0.85 * coalesce(inflow, 0)
    FROM ranks
    LEFT JOIN (SELECT target_id, sum(share * pagerank) AS inflow FROM links JOIN ranks ON node_id = source_id GROUP BY ALL)
        ON target_id = node_id
    WHERE step < 20)
SELECT node_id, pagerank FROM ranks WHERE step = 20
