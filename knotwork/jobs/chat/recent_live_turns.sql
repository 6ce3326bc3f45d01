FROM chat_turns WHERE {{is_live_at_export}}
QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY turn_idx DESC) <= 20
