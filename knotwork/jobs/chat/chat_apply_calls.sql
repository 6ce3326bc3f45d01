WITH numbering AS (
    SELECT greatest(max(turn_idx) + 1 - least((SELECT min(call_id) FROM chat_calls WHERE op <> 'read'), 0), 0) AS shift
    FROM chat_turns),
remaining AS (
    FROM chat_turns ANTI JOIN (FROM chat_calls WHERE op = 'clear') USING (conversation_id)
    UNION ALL
    SELECT * REPLACE (turn_idx + (SELECT shift FROM numbering) AS turn_idx) FROM {{stream_chat_store}})
SELECT conversation_id, row_number() OVER (PARTITION BY conversation_id ORDER BY turn_idx) AS turn_no,
       * EXCLUDE (conversation_id)
FROM remaining
