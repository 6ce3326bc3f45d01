SELECT seq,
       CASE WHEN trim(body, blanks) <> ''
            THEN list_transform(string_split(body, ','), lambda piece: trim(piece, blanks)) END AS source_list,
       coalesce(len(source_list), 0)::INT AS source_count
FROM (SELECT seq, regexp_replace(sources, '^\{|\}$', '', 'g') AS body, {{white_space}} AS blanks FROM inferred_edge_runs)
