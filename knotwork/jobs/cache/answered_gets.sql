-- Every get with the value that its cache held at that point, if any.
SELECT g.call_id, called_at, g.cache_name, g.key, v.call_id AS set_call_id, v.value,
       CASE WHEN v.key IS NULL THEN 'absent' WHEN expires_at <= called_at THEN 'expired' ELSE 'hit' END AS outcome
FROM (SELECT DISTINCT * FROM cache_calls WHERE op = 'get') g
LEFT JOIN {{cached_values}} v ON v.cache_name = g.cache_name AND v.key = g.key
    AND (v.call_id IS NULL OR v.call_id < g.call_id) AND (end_call_id IS NULL OR g.call_id < end_call_id)
