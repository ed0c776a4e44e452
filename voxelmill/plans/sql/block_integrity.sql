-- uses: block_lines
SELECT session_id, run, ev_name, block, trial, count(*) AS n_rows,
       list(sub_trial ORDER BY sub_trial) IS NOT DISTINCT FROM range(1, last_sub_trial + 1) AS is_complete,
       min(start_ms) FILTER (sub_trial = 1) / 1000 AS onset_s,
       max(end_ms) FILTER (sub_trial = last_sub_trial) / 1000 - onset_s AS duration_s
FROM block_lines
WHERE block IS NOT NULL AND trial IS NOT NULL
GROUP BY session_id, run, ev_name, block, trial, last_sub_trial
