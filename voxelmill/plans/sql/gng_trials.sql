-- uses: corrected_lines
-- The go/no-go trials that can be scored.
SELECT *, replace(procedure_sub_trial, 'GoProc', '') AS go_load, condition_log_level5 AS cue,
       (gng_cue_onset_time - trigger_wait_rt_time_trial) / 1000 AS onset_s,
       gng_cue_onset_to_onset_time / 1000 AS duration_s
FROM corrected_lines
WHERE run LIKE 'GNG%' AND procedure_sub_trial IN ('TwoGoProc', 'ThreeGoProc', 'FourGoProc')
  AND condition_log_level5 IN ('Go', 'NoGo') AND gng_acc IS NOT NULL
