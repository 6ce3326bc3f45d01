WITH RECURSIVE arcs AS {{edge_arcs}},
labels (node, label) USING KEY (node) AS (
    SELECT id, id FROM graph_nodes
    UNION ALL
    SELECT other, min(changed.label)
    FROM labels changed JOIN arcs USING (node) LEFT JOIN recurring.labels known ON known.node = other
    WHERE known.label IS NULL OR changed.label < known.label
    GROUP BY other)
SELECT id AS node_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM graph_nodes JOIN labels ON node = id
