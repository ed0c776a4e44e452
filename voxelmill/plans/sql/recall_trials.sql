-- uses: corrected_lines
-- The recall trials, with the columns of their own run.
SELECT session_id, subject_id, run, line_no, split_part(stimulus_trial, '_', 1) AS trial_type, threat_rating,
       trigger_wait_rt_time_block AS zero_ms,
       if(run LIKE '%2', cs_image_recall_onset_time2, cs_image_recall_onset_time) AS image_at,
       if(run LIKE '%2', cs_image_recall_onset_to_onset_time2, cs_image_recall_onset_to_onset_time) AS image_ms,
       if(run LIKE '%2', threat_resp_onset_time2, threat_resp_onset_time) AS answer_at,
       if(run LIKE '%2', threat_resp_onset_to_onset_time2, threat_resp_onset_to_onset_time) AS answer_ms,
       if(run LIKE '%2', threat_resp_rt2, threat_resp_rt) AS rt
FROM corrected_lines
WHERE run LIKE 'ExtinctionRecall%' AND stimulus_trial IN ('CSPlus_Threat', 'CSMinus_Threat')
