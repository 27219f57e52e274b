WITH s AS (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM usage_lines),
v AS (SELECT file_name, line_no, value, CASE WHEN regexp_full_match(value, '^\s*$') THEN 'blank'
            WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[1], '^-?[0-9]+$') THEN 'bad_start_time'
            WHEN NOT regexp_full_match(f[2], '^-?[0-9]+$') THEN 'bad_end_time'
            WHEN (coalesce(f[6], '') <> '' AND NOT regexp_full_match(f[6], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) OR (coalesce(f[7], '') <> '' AND NOT regexp_full_match(f[7], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) OR (coalesce(f[8], '') <> '' AND NOT regexp_full_match(f[8], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) OR (coalesce(f[9], '') <> '' AND NOT regexp_full_match(f[9], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) OR (coalesce(f[10], '') <> '' AND NOT regexp_full_match(f[10], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) OR (coalesce(f[11], '') <> '' AND NOT regexp_full_match(f[11], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) OR (coalesce(f[12], '') <> '' AND NOT regexp_full_match(f[12], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) OR (coalesce(f[13], '') <> '' AND NOT regexp_full_match(f[13], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) OR (coalesce(f[14], '') <> '' AND NOT regexp_full_match(f[14], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) OR (coalesce(f[15], '') <> '' AND NOT regexp_full_match(f[15], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$')) THEN 'bad_metric' END AS reason FROM s)
SELECT * FROM v WHERE reason IS NOT NULL
