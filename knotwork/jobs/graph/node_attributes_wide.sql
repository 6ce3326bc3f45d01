SELECT id AS node_id, name, type,
       min(value) FILTER (key = 'era') AS era,
       min(value) FILTER (key = 'status') AS status,
       arg_min(number_value, value) FILTER (key = 'year' AND kind = 'number') AS year,
       arg_min(number_value, value) FILTER (key = 'rating' AND kind = 'number') AS rating,
       arg_min(bool_value, value) FILTER (key = 'verified' AND kind = 'boolean') AS verified,
       coalesce(list_sort(list(DISTINCT value) FILTER (key = 'tags' AND value IS NOT NULL)), []) AS tags
FROM graph_nodes LEFT JOIN {{decode_properties}} p ON p.node_id = id
GROUP BY id, name, type
