-- Every value that a cache held, with the call that displaced it. Exported values have no call_id.
WITH changes AS {{cache_changes}},
held AS (
    SELECT call_id, cache_name, key, value, expires_at FROM changes WHERE op = 'set'
    UNION ALL
    SELECT NULL, cache_name, key, value, expires_at FROM cache_entries),
displacing AS (
    SELECT call_id, op, cache_name, key FROM changes WHERE op <> 'clear'
    UNION
    SELECT c.call_id, op, cache_name, h.key FROM changes c JOIN held h USING (cache_name) WHERE op = 'clear')
SELECT h.*, arg_min(op, d.call_id) AS ended_by, min(d.call_id) AS end_call_id
FROM held h
LEFT JOIN displacing d ON d.cache_name = h.cache_name AND d.key = h.key AND (h.call_id IS NULL OR d.call_id > h.call_id)
GROUP BY ALL
