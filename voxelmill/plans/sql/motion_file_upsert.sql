-- uses: motion_points, number_lines
WITH delivered AS (
    FROM number_lines WHERE suffix = '.par'
    QUALIFY bool_and(len(numbers) = 6 AND list_count(numbers) = 6) OVER (PARTITION BY file_id)
)
SELECT *, false AS from_file FROM motion_points ANTI JOIN delivered USING (session_id, run)
UNION ALL
SELECT session_id, run, line_no - 1, numbers[1], numbers[2], numbers[3], numbers[4], numbers[5], numbers[6], true
FROM delivered
