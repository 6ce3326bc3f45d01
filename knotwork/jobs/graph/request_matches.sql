-- Each search, filter and hybrid request with the nodes that meet the conditions of its kind.
SELECT request_id, kind, n.id AS node_id, n.name, n.type
FROM read_requests r
JOIN (SELECT id, name, type,
             [['name', name], ['type', type]]
                 || coalesce(list([key, value]) FILTER (key NOT IN ('name', 'type') AND value IS NOT NULL), []) AS pairs
      FROM graph_nodes LEFT JOIN node_properties ON node_id = id GROUP BY id, name, type) n
    ON regexp_matches(n.name, '(?s)' || replace(replace(regexp_escape(coalesce(search_text, '')), '\%', '.*'), '_', '.'))
WHERE kind = 'search' OR kind IN ('filter', 'hybrid')
    AND (coalesce(len(node_types), 0) = 0 OR list_contains(node_types, n.type))
    AND (coalesce(len(tags), 0) = 0 OR len(list_filter(tags, lambda tag: list_contains(pairs, ['tags', tag]))) > 0)
    AND (kind = 'hybrid'
         OR coalesce(len(list_filter(attribute_values, lambda a: NOT list_contains(pairs, [a.key, a.value]))), 0) = 0)
