WITH typed AS (
    SELECT type AS node_type, p.*, count(*) OVER (PARTITION BY node_id, key, kind) AS on_node
    FROM {{decode_properties}} p JOIN graph_nodes ON id = node_id)
SELECT node_type, key, kind, count(*) AS row_count, count(DISTINCT node_id) AS node_count,
       count(DISTINCT node_id) FILTER (on_node > 1) AS repeated_nodes, count(*) - count(value) AS null_values,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS longest_value,
       count(DISTINCT node_id) / (SELECT count(*) FROM graph_nodes WHERE type = node_type) AS node_share
FROM typed GROUP BY node_type, key, kind
