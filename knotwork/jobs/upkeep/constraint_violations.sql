WITH cells AS (
    SELECT 'graph_nodes' AS table_name, *
    FROM (SELECT id AS record_id, id, name, type FROM graph_nodes) UNPIVOT (text FOR column_name IN (id, name, type))
    UNION ALL
    SELECT 'graph_edges', * FROM (SELECT id AS record_id, id, source_id, target_id, type FROM graph_edges)
        UNPIVOT (text FOR column_name IN (id, source_id, target_id, type))
    UNION ALL
    SELECT 'node_properties', * FROM (SELECT node_id AS record_id, node_id, key, value_type FROM node_properties)
        UNPIVOT (text FOR column_name IN (node_id, key, value_type))
    UNION ALL
    SELECT 'node_content', * FROM (SELECT node_id AS record_id, node_id, content_type FROM node_content)
        UNPIVOT (text FOR column_name IN (node_id, content_type))),
broken (table_name, record_id, column_name, rule_name) AS (
    SELECT table_name, record_id, column_name, 'too_long' FROM cells
    WHERE length(text) > CASE column_name WHEN 'name' THEN 500 WHEN 'type' THEN 100
                                          WHEN 'value_type' THEN 50 WHEN 'content_type' THEN 50 ELSE 255 END
    UNION ALL
    SELECT 'node_properties', node_id, 'key', 'repeated_key' FROM node_properties
    QUALIFY count(*) OVER (PARTITION BY node_id, key) > 1
    UNION ALL SELECT 'chat_turns', conversation_id, 'content', 'null_value' FROM chat_turns WHERE content IS NULL
    UNION ALL SELECT 'cache_entries', key, 'value', 'null_value' FROM cache_entries WHERE value IS NULL
    UNION ALL
    SELECT 'node_embeddings', node_id, 'embedding', 'bad_vector' FROM node_embeddings WHERE NOT {{embedding_is_well_formed}})
SELECT *, count(*) AS row_count FROM broken GROUP BY ALL
