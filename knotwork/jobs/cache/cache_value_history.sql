SELECT v.call_id, v.cache_name, v.key, expires_at, ended_by, end_call_id,
       count(*) FILTER (outcome = 'hit') AS hits, count(*) FILTER (outcome = 'expired') AS expired_gets
FROM {{cached_values}} v LEFT JOIN {{answered_gets}} ON set_call_id = v.call_id
WHERE v.call_id IS NOT NULL
GROUP BY ALL
