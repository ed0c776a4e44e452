-- uses: gng_trials
SELECT session_id, run, concat_ws('_', go_load, cue, if(gng_acc = 1, 'Correct', 'Incorrect')) AS ev_name,
       row_number() OVER (PARTITION BY session_id, run, go_load, cue, gng_acc ORDER BY line_no)::INT AS seq,
       onset_s, duration_s
FROM gng_trials
UNION ALL
SELECT session_id, run, 'ALL_Go_Incorrect',
       row_number() OVER (PARTITION BY session_id, run ORDER BY printf('%.3f', onset_s) NULLS LAST, line_no)::INT,
       onset_s, duration_s
FROM gng_trials WHERE cue = 'Go' AND gng_acc = 0
