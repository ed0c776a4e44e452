-- uses: corrected_lines, block_columns
WITH kept AS (
    SELECT DISTINCT split_part(block_name, 'Run', 1) AS task, log_column FROM block_columns WHERE is_expected
), cells AS (
    SELECT session, line, log_column
    FROM (SELECT session_id AS session, line_no AS line, COLUMNS(*)::VARCHAR FROM corrected_lines)
         UNPIVOT (cell FOR log_column IN (COLUMNS(* EXCLUDE (session, line))))
)
SELECT session_id, task, count(DISTINCT line_no) AS n_rows,
       (3 + count(DISTINCT kept.log_column) + (task = 'GNG')::INT)::INT AS n_columns,
       count(cells.log_column) AS n_filled, min(line_no) AS first_line, max(line_no) AS last_line
FROM corrected_lines
JOIN kept ON contains(procedure_block, task)
LEFT JOIN cells ON session = session_id AND line = line_no AND cells.log_column = kept.log_column
GROUP BY session_id, task
