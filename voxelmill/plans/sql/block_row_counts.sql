-- uses: corrected_lines
SELECT session_id, coalesce(procedure_block, '(none)') AS block_name, count(*) AS n_rows,
       count(*) FILTER (latest_filler > 0) AS n_filler_timed,
       count(*) FILTER (coalesce(latest_filler, 0) <= 0) AS n_trials,
       count(*) FILTER (procedure_trial LIKE '%Simpson%') AS n_filler_labelled
FROM (SELECT *, greatest(*COLUMNS('_simpson_onset_time$')) AS latest_filler FROM corrected_lines)
GROUP BY ALL
