WITH gaps AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY conversation_id ORDER BY created_at) AS gap
    FROM {{appended_turns}}),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY conversation_id ORDER BY created_at) AS session_no
    FROM gaps)
SELECT conversation_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS turn_count,
       count(*) FILTER (role = 'assistant') AS assistant_turns
FROM numbered GROUP BY conversation_id, session_no
