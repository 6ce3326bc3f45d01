SELECT * REPLACE (coalesce(value, '') AS value) FROM {{cache_apply_calls}}
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-02 00:00:00+00'
