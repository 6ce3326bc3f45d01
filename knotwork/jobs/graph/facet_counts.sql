WITH matches AS (FROM {{request_matches}} WHERE kind = 'filter')
SELECT request_id, 'type' AS facet, type AS facet_value, count(*) AS node_count FROM matches GROUP BY ALL
UNION ALL
SELECT request_id, 'tag', value, count(DISTINCT node_id)
FROM matches JOIN node_properties USING (node_id) WHERE key = 'tags' AND value IS NOT NULL GROUP BY ALL
