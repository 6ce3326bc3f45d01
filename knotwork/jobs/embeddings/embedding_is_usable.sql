-- Whether `embedding` holds exactly 64 finite numbers, not all zero.
{{embedding_is_well_formed}} AND len(list_filter(embedding, lambda number: number <> 0)) > 0
