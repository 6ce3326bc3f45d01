WITH objects AS MATERIALIZED (SELECT node_id, metadata FROM {{typed_content}} WHERE json_type = 'object'),
members AS (
    SELECT node_id, m.key AS field_name, coalesce(m.value::VARCHAR, 'null') AS text FROM objects, json_each(metadata) m
    QUALIFY row_number() OVER (PARTITION BY node_id, m.key ORDER BY m.id DESC) = 1),
typed AS (SELECT *, {{json_type_of_text}} AS json_type FROM members)
SELECT node_id, field_name, json_type,
       CASE WHEN json_type = 'string' THEN json_extract_string(text, '$') END AS text_value,
       CASE WHEN json_type = 'number' THEN text::DOUBLE END AS number_value,
       CASE WHEN json_type = 'boolean' THEN text = 'true' END AS bool_value
FROM typed
