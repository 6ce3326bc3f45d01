-- Whether a row with `expires_at` can be read at the time of the export.
expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'
