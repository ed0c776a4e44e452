-- uses: number_lines
-- The tokens of the runs' files, numbered from 0 across lines.
SELECT session_id, run, suffix, (generate_subscripts(numbers, 1) - 1)::INT AS place, unnest(numbers) AS value
FROM (SELECT session_id, run, suffix, flatten(list(numbers ORDER BY line_no)) AS numbers FROM number_lines GROUP BY ALL)
