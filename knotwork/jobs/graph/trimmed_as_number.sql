-- The value of `trimmed` under ECMAScript string-to-number conversion.
CASE WHEN coalesce(trimmed, '') = '' THEN 0::DOUBLE
     WHEN regexp_full_match(trimmed, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
         THEN try_cast(trimmed AS DOUBLE)
     WHEN regexp_full_match(lower(trimmed), '0x[0-9a-f]+|0o[0-7]+|0b[01]+')
         THEN list_sum(list_transform(string_split(reverse(lower(trimmed)[3:]), ''), lambda digit, place:
             (strpos('0123456789abcdef', digit) - 1)::HUGEINT
                 << (place - 1) * CASE lower(trimmed)[2] WHEN 'x' THEN 4 WHEN 'o' THEN 3 ELSE 1 END))::VARCHAR::DOUBLE
     ELSE 'NaN'::DOUBLE END
