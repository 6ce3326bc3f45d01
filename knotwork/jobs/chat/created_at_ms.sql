-- `created_at` in whole milliseconds since 1970, rounded down; 0 for null.
coalesce(floor(epoch_us(created_at) / 1000), 0)::BIGINT
