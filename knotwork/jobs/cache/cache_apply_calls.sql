SELECT cache_name, key, value, expires_at FROM {{cached_values}} WHERE end_call_id IS NULL
