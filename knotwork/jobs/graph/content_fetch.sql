WITH checked AS (
    SELECT node_id, content, coalesce(content_type, 'markdown') AS content_type, metadata,
           CASE WHEN coalesce(metadata, '') = '' THEN 'none' WHEN json_type = 'malformed' THEN 'bad' ELSE 'ok' END
               AS metadata_state
    FROM {{typed_content}})
SELECT id AS node_id, c.node_id IS NOT NULL AS is_found, content, content_type, metadata_state,
       CASE WHEN metadata_state = 'ok' THEN metadata END AS metadata
FROM graph_nodes LEFT JOIN checked c ON c.node_id = id
