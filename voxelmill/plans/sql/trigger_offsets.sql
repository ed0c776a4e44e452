-- uses: corrected_lines
SELECT session_id, run, count(DISTINCT started) AS n_triggers, count(*) - count(started) AS n_without,
       min((started - waiting) / 1000) AS min_shift_s, max((started - waiting) / 1000) AS max_shift_s
FROM (
    SELECT *, if(run LIKE 'GNG%', trigger_wait_rt_time_trial, trigger_wait_rt_time_block) AS started,
           if(run LIKE 'GNG%', trigger_wait_onset_time_trial, trigger_wait_onset_time_block) AS waiting
    FROM corrected_lines WHERE run IS NOT NULL
)
GROUP BY ALL
