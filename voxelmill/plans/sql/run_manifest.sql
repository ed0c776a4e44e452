-- uses: booked_runs, corrected_lines, imaged_runs, motion_points
SELECT session_id, run, regexp_replace(run, '[0-9]', '') AS task, try_cast(right(run, 1) AS INT) AS run_no,
       task || 'Run' || run_no AS block_name, lower(task) AS folder, coalesce(logged, 0) AS n_log_rows,
       coalesce(imaged_runs.n_volumes, 0)::BIGINT AS n_volumes, coalesce(moved, 0) AS n_motion_rows,
       CASE WHEN imaged_runs.n_volumes IS NULL AND logged IS NULL AND run <> 'Rest' THEN 'absent'
            WHEN imaged_runs.n_volumes IS NULL THEN 'no_image'
            WHEN logged IS NULL AND run <> 'Rest' THEN 'no_log' ELSE 'ready' END AS status
FROM booked_runs
LEFT JOIN (SELECT session_id, run, count(*) AS logged FROM corrected_lines GROUP BY ALL) USING (session_id, run)
LEFT JOIN (SELECT session_id, run, count(*) AS moved FROM motion_points GROUP BY ALL) USING (session_id, run)
LEFT JOIN imaged_runs USING (session_id, run)
