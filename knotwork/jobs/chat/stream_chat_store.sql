FROM {{appended_turns}} t
WHERE NOT EXISTS (FROM chat_calls c WHERE op = 'clear' AND c.conversation_id = t.conversation_id AND call_id > turn_idx)
