-- The valid embedding writes, each once, with their vector parsed.
FROM (SELECT DISTINCT * REPLACE (try_cast(string_split(embedding[2:-2], ',') AS FLOAT[]) AS embedding)
      FROM embedding_writes
      WHERE regexp_full_match(embedding[:-2] || ',', '\[( *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *,)+')
          AND embedding[-1] = ']' AND node_id || embedding_model || embedding_version || embedding_hash IS NOT NULL)
WHERE {{embedding_is_well_formed}}
