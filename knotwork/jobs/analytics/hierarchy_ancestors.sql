WITH RECURSIVE parents AS (
    SELECT DISTINCT source_id, target_id FROM graph_edges
    WHERE type = 'nested_in' AND source_id IN (SELECT id FROM graph_nodes) AND target_id IN (SELECT id FROM graph_nodes)),
chain (node_id, ancestor_id, hops) USING KEY (node_id, ancestor_id) AS (
    SELECT source_id, target_id, 1 FROM parents
    UNION ALL
    SELECT DISTINCT c.node_id, target_id, c.hops + 1
    FROM chain c JOIN parents ON source_id = c.ancestor_id
    ANTI JOIN recurring.chain known ON known.node_id = c.node_id AND known.ancestor_id = target_id)
FROM chain
