WITH bodies AS (SELECT DISTINCT write_id, regexp_replace(embedding, '^\[|\]$', '', 'g') AS body FROM embedding_writes),
pieces AS (
    SELECT write_id, place, trim(piece, {{white_space}}) AS trimmed
    FROM bodies, unnest(string_split(body, ',')) WITH ORDINALITY AS p (piece, place)
    WHERE trim(body, {{white_space}}) <> ''),
parsed AS (SELECT write_id, list({{trimmed_as_number}} ORDER BY place) AS numbers FROM pieces GROUP BY write_id)
SELECT write_id, embedding AS numbers, len(embedding)::INT AS vector_size, {{embedding_is_usable}} AS is_usable
FROM (SELECT write_id, coalesce(numbers, []) AS embedding FROM bodies LEFT JOIN parsed USING (write_id))
