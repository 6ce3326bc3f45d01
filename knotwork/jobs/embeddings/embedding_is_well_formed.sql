-- Whether `embedding` holds exactly 64 finite numbers.
len(embedding) = 64 AND len(list_filter(embedding, lambda number: isfinite(number))) = 64
