-- uses: judged_lines
WITH counted AS (
    SELECT file_id, session_id, arrived_at, count(verdict) AS n_lines,
           count(*) FILTER (verdict = 'good')::INT AS n_good,
           count(*) FILTER (verdict = 'ragged')::INT AS n_ragged,
           count(*) FILTER (verdict = 'mistyped')::INT AS n_mistyped
    FROM log_drops LEFT JOIN judged_lines USING (file_id)
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN n_lines = 0 THEN 'empty'
                   WHEN file_id NOT IN (SELECT file_id FROM header_cells WHERE log_column = 'block')
                     OR file_id NOT IN (SELECT file_id FROM header_cells WHERE log_column = 'procedure_block')
                   THEN 'bad_header'
                   WHEN n_good = 0 THEN 'no_good_line' ELSE 'ok' END AS status
    FROM counted
)
SELECT file_id, session_id, status, n_good, n_ragged, n_mistyped,
       status = 'ok'
       AND row_number() OVER (PARTITION BY session_id, status ORDER BY arrived_at DESC, file_id DESC) = 1 AS is_current
FROM judged
