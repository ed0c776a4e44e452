-- uses: event_file_inventory, number_lines
SELECT session_id, run, suffix[2:-5] AS ev_name, line_no AS seq, if(is_valid, numbers[1], NULL) AS onset_s,
       if(is_valid, numbers[2], NULL) AS duration_s, if(is_valid, numbers[3], NULL) AS amplitude, is_valid
FROM (SELECT *, len(numbers) = 3 AND list_count(numbers) = 3 AS is_valid FROM number_lines)
WHERE starts_with(suffix, '_') AND length(suffix) > 5
  AND file_id IN (SELECT file_id FROM event_file_inventory WHERE file_role = 'events')
