SELECT cache_name, time_bucket(INTERVAL 1 HOUR, called_at) AS hour_start, count(*) AS gets,
       count(*) FILTER (outcome = 'hit') AS hit_gets, count(*) FILTER (outcome = 'expired') AS expired_gets,
       count(*) FILTER (outcome = 'absent') AS absent_gets, hit_gets / gets AS hit_rate
FROM {{answered_gets}} GROUP BY cache_name, hour_start
