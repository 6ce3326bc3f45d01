-- Each run's last entry per ordered pair, with the run's age: 1 for the newest.
SELECT *, dense_rank() OVER (ORDER BY run_no DESC) AS age FROM inferred_edge_runs
QUALIFY seq = max(seq) OVER (PARTITION BY run_no, source_id, target_id)
