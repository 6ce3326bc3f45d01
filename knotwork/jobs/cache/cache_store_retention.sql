WITH versions (version_no, calls_before, purged_at) AS (
    VALUES (3, TIMESTAMPTZ '2026-03-01 18:00:00+00', TIMESTAMPTZ '2026-03-01 18:00:00+00'),
           (4, TIMESTAMPTZ 'infinity', TIMESTAMPTZ '2026-03-02 00:00:00+00')),
changes AS (
    SELECT v.*, c.* FROM {{cache_changes}} c JOIN (SELECT DISTINCT call_id, called_at FROM cache_calls) USING (call_id)
    JOIN versions v ON called_at < calls_before
    UNION ALL BY NAME
    SELECT *, 'set' AS op FROM versions, cache_entries)
SELECT version_no, cache_name, key, value, expires_at FROM changes held
WHERE op = 'set' AND (expires_at IS NULL OR expires_at >= purged_at)
    AND NOT EXISTS (FROM changes later WHERE (later.version_no, later.cache_name) = (held.version_no, held.cache_name)
                        AND (later.op = 'clear' OR later.key = held.key)
                        AND later.call_id IS NOT NULL AND (held.call_id IS NULL OR later.call_id > held.call_id))
