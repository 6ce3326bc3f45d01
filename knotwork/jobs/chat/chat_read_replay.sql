WITH reads AS (
    SELECT DISTINCT call_id, called_at, conversation_id, turn_limit,
           (SELECT max(c.call_id) FROM chat_calls c
            WHERE c.op = 'clear' AND c.conversation_id = r.conversation_id AND c.call_id < r.call_id) AS cleared_at
    FROM chat_calls r WHERE op = 'read'),
turns AS (SELECT *, false AS is_new FROM chat_turns UNION ALL SELECT *, true FROM {{appended_turns}}),
returned AS (
    FROM reads JOIN turns USING (conversation_id)
    WHERE (NOT is_new OR turn_idx < call_id) AND (cleared_at IS NULL OR is_new AND turn_idx > cleared_at)
        AND (expires_at IS NULL OR expires_at > called_at)
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY is_new DESC, turn_idx DESC) <= turn_limit)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY is_new, turn_idx)::INT AS turn_no,
       if(role = 'assistant', role, 'user') AS role, coalesce(content, '') AS content, {{created_at_ms}} AS timestamp_ms
FROM returned
