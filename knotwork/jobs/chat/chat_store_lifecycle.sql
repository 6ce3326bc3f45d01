WITH stages (stage_no, calls_before, purged_at) AS (
    VALUES (1, TIMESTAMPTZ '2026-03-01 12:00:00+00', TIMESTAMPTZ '2026-03-01 12:00:00+00'),
           (2, TIMESTAMPTZ 'infinity', TIMESTAMPTZ '2026-03-02 06:00:00+00')),
turns AS (
    SELECT *, false AS is_appended FROM stages, chat_turns
    UNION ALL BY NAME
    SELECT *, true AS is_appended FROM stages, {{appended_turns}} WHERE created_at < calls_before)
SELECT stage_no, conversation_id,
       row_number() OVER (PARTITION BY stage_no, conversation_id ORDER BY is_appended, turn_idx) AS turn_no,
       role, content, retrieved_node_ids, created_at, expires_at
FROM turns t
WHERE (expires_at IS NULL OR expires_at >= purged_at)
    AND NOT EXISTS (FROM chat_calls c WHERE op = 'clear' AND c.conversation_id = t.conversation_id
                        AND called_at < calls_before AND (NOT is_appended OR call_id > turn_idx))
