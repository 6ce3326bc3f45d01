WITH stored (store_name, expires_at, text) AS (
    SELECT 'chat', expires_at, content FROM chat_turns
    UNION ALL
    SELECT 'cache:' || cache_name, expires_at, value FROM cache_entries),
hourly AS (
    SELECT store_name, time_bucket(INTERVAL 1 HOUR, expires_at) AS hour_start, count(*) AS row_count,
           sum(coalesce(strlen(text), 0))::BIGINT AS byte_count
    FROM stored WHERE expires_at IS NOT NULL GROUP BY ALL)
SELECT *, sum(row_count) OVER so_far::BIGINT AS cumulative_rows, sum(byte_count) OVER so_far::BIGINT AS cumulative_bytes
FROM hourly WINDOW so_far AS (PARTITION BY store_name ORDER BY hour_start)
