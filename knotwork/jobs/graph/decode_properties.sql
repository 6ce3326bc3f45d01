SELECT node_id, key, value,
       CASE WHEN value_type IN ('number', 'boolean', 'json') THEN value_type ELSE 'string' END AS kind,
       CASE WHEN value_type = 'number' THEN {{trimmed_as_number}} END AS number_value,
       CASE WHEN value_type = 'boolean' THEN coalesce(value = 'true', false) END AS bool_value,
       CASE WHEN value_type = 'json' THEN {{json_type_of_text}} END AS json_type
FROM (SELECT *, value AS text, trim(value, {{white_space}}) AS trimmed FROM node_properties)
