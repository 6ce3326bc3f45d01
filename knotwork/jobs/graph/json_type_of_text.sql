-- The RFC 8259 type of `text`. DuckDB also accepts trailing commas and non-finite numbers, which are ruled out here.
CASE WHEN text IS NULL THEN 'null'
     WHEN NOT json_valid(text)
         OR regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN 'malformed'
     ELSE CASE regexp_extract(text, '\S') WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
         WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END END
