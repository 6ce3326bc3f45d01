SELECT conversation_id, row_number() OVER (PARTITION BY conversation_id ORDER BY turn_idx)::INT AS turn_no,
       turn_idx AS call_id, if(role = 'assistant', role, 'user') AS role, content, {{created_at_ms}} AS timestamp_ms
FROM (FROM {{stream_chat_store}} QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY turn_idx DESC) <= 20)
