WITH calls AS (SELECT DISTINCT *, epoch_us(called_at) AS micros FROM cache_calls WHERE key IS NOT NULL)
SELECT g.call_id, g.cache_name, g.key, s.call_id AS set_call_id, (s.micros - g.micros) // 1000 AS wait_ms
FROM (FROM calls WHERE op = 'get') g
LEFT JOIN (FROM calls WHERE op = 'set' AND value IS NOT NULL) s
    ON s.cache_name = g.cache_name AND s.key = g.key AND s.micros > g.micros AND s.micros <= g.micros + 60000000
QUALIFY row_number() OVER (PARTITION BY g.call_id ORDER BY s.micros, s.call_id) = 1
