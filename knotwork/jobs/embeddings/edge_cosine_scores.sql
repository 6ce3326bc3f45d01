WITH vectors AS {{current_vectors}}
SELECT id AS edge_id, source_id, target_id, round(list_cosine_similarity(s.embedding, t.embedding), 6) AS score
FROM graph_edges JOIN vectors s ON s.node_id = source_id JOIN vectors t ON t.node_id = target_id
