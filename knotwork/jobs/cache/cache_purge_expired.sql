SELECT cache_name, key, value, expires_at, {{is_live_at_export}} AS is_live FROM cache_entries
WHERE expires_at IS NULL OR expires_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
