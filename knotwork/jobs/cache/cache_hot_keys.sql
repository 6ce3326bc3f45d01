SELECT cache_name, key, count(DISTINCT call_id) AS get_estimate,
       sum(get_estimate) OVER (PARTITION BY cache_name)::BIGINT AS total_gets
FROM cache_calls WHERE op = 'get' AND key IS NOT NULL
GROUP BY cache_name, key
QUALIFY 100 * get_estimate >= total_gets
