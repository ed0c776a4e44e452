WITH split AS (
    SELECT file_id, session_id, regexp_split_to_array(regexp_replace(body, '\r?\n$', ''), '\r?\n') AS lines
    FROM scan_headers
), found AS (
    SELECT file_id, session_id,
           list_transform(
               list_transform(
                   ['Patient name', 'Examination date/time', 'Scan Duration', 'Max. number of dynamics',
                    'Max. number of slices/locations', 'Repetition time', 'Scan resolution', 'FOV', 'EPI factor',
                    'Water Fat shift', 'Preparation direction'],
                   lambda label: list_filter(lines, lambda line: contains(line, label))[1]),
               lambda line: CASE WHEN contains(line, ':') THEN trim(line[instr(line, ':') + 1:], E' \t\r\n') END)
           || list_transform([23, 24, 26, 29, 30, 31, 36], lambda k: regexp_extract_all(lines[-3], '[^ \t\r\n]+')[k])
           AS texts
    FROM split
), converted AS (
    SELECT *, list_transform(texts, lambda s: CASE
                  WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND isfinite(try_cast(s AS DOUBLE)) THEN try_cast(s AS DOUBLE) END) AS numbers
    FROM found
)
SELECT file_id, session_id, texts[1] AS patient_name, texts[2] AS examined, numbers[3] AS duration_s,
       numbers[4] AS n_dynamics, numbers[5] AS n_slices, numbers[6] AS repetition_ms, texts[7] AS resolution,
       texts[8] AS fov, numbers[9] AS epi_factor, numbers[10] AS fat_shift, texts[11] AS direction,
       numbers[12] AS thickness, numbers[13] AS gap,
       CASE texts[14] WHEN '1' THEN 'TRA' WHEN '2' THEN 'SAG' WHEN '3' THEN 'COR' END AS orientation,
       numbers[15] AS spacing_x, numbers[16] AS spacing_y, numbers[17] AS echo_time, numbers[18] AS flip_angle
FROM converted
