-- uses: run_files
-- The non-blank lines of the runs' files, numbered from 1. A token that is no number is null.
WITH split AS (
    SELECT *, generate_subscripts(lines, 1) AS place, regexp_extract_all(unnest(lines), '[^ \t\r\n]+') AS tokens
    FROM (SELECT file_id, session_id, run, suffix, string_split(body, chr(10)) AS lines FROM run_files)
)
SELECT file_id, session_id, run, suffix, row_number() OVER (PARTITION BY file_id ORDER BY place)::INT AS line_no,
       list_transform(tokens, lambda s: CASE
           WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(s AS DOUBLE)) THEN try_cast(s AS DOUBLE) END) AS numbers
FROM split WHERE len(tokens) > 0
