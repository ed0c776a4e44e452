-- The non-empty lines of every dropped log, split into cells. Position 0 is the header.
SELECT file_id, generate_subscripts(lines, 1) - 1 AS position, string_split(unnest(lines), chr(9)) AS cells
FROM (
    SELECT file_id,
           list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM log_drops
)
