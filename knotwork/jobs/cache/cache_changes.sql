-- The calls that change a cache, each once, with the expiry that a set gives.
SELECT DISTINCT call_id, op, cache_name, key, value,
       called_at + to_seconds(coalesce(ttl_seconds, if(cache_name = 'llm', 300, NULL))) AS expires_at
FROM cache_calls WHERE op IN ('delete', 'clear') OR op = 'set' AND key || value IS NOT NULL
