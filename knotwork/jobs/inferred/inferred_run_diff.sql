WITH lists AS {{run_lists}}
SELECT source_id, target_id,
       CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
       o.type AS old_type, n.type AS new_type, o.score AS old_score, n.score AS new_score
FROM (FROM lists WHERE age = 2) o FULL JOIN (FROM lists WHERE age = 1) n USING (source_id, target_id)
WHERE o.type IS DISTINCT FROM n.type OR o.score IS DISTINCT FROM n.score
