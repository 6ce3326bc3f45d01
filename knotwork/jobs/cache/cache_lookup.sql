SELECT cache_name, key, value IS NOT NULL AS is_found, value
FROM (SELECT DISTINCT cache_name, key FROM cache_calls WHERE op = 'get' AND key IS NOT NULL)
LEFT JOIN (SELECT cache_name, key, coalesce(value, '') AS value FROM cache_entries WHERE {{is_live_at_export}})
    USING (cache_name, key)
