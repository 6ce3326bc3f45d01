SELECT call_id, cache_name, key, outcome, if(outcome = 'hit', coalesce(value, ''), NULL) AS value FROM {{answered_gets}}
