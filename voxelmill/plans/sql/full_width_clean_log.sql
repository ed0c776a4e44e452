-- uses: log_file_validation
WITH current_files AS (
    SELECT file_id, session_id FROM log_file_validation WHERE is_current
), extras AS (
    SELECT file_id, clean_name, min(cell_no) AS cell_no
    FROM header_cells JOIN current_files USING (file_id)
    WHERE log_column IS NULL AND clean_name <> ''
    GROUP BY ALL
), filled AS (
    SELECT file_id, clean_name, cells[cell_no] AS cell,
           regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false) AS is_number
    FROM extras JOIN dropped_lines USING (file_id) JOIN judged_lines USING (file_id, position)
    WHERE verdict = 'good' AND cell <> ''
), typed AS (
    SELECT clean_name, CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'bigint'
                            WHEN bool_and(is_number) THEN 'double' ELSE 'string' END AS data_type
    FROM extras LEFT JOIN filled USING (file_id, clean_name)
    GROUP BY ALL
), readings AS (
    SELECT session_id, clean_name, data_type, cell_no IS NOT NULL AS in_file, cell,
           if(data_type = 'bigint', try_cast(cell AS BIGINT), NULL) AS whole,
           if(data_type <> 'string', try_cast(cell AS DOUBLE), NULL) AS amount,
           if(data_type = 'string', cell, NULL) AS label
    FROM current_files CROSS JOIN typed
    LEFT JOIN extras USING (file_id, clean_name) LEFT JOIN filled USING (file_id, clean_name)
)
SELECT session_id, clean_name, data_type, in_file, count(cell) AS n_filled,
       count(DISTINCT (whole, amount, label)) FILTER (cell IS NOT NULL) AS n_distinct,
       min(amount) AS min_number, max(amount) AS max_number, min(label) AS min_text, max(label) AS max_text
FROM readings
GROUP BY ALL
