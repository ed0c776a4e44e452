-- uses: corrected_lines
-- The lines of the block designs, each with the time at which it would open and close its block.
WITH conditions (run, label, ev_name) AS (
    VALUES ('WMFaces1', 'calm', 'calm'), ('WMFaces1', 'angry', 'angry'),
           ('WMFaces2', 'calm2', 'calm'), ('WMFaces2', 'angry2', 'angry'),
           ('WMShapes1', 'low', 'low'), ('WMShapes1', 'high', 'high'),
           ('WMShapes2', 'low2', 'low'), ('WMShapes2', 'high2', 'high')
)
SELECT session_id, run, ev_name, line_no, block, trial, sub_trial, 5 AS last_sub_trial,
       CASE run WHEN 'WMFaces1' THEN prep_onset_time WHEN 'WMFaces2' THEN prep_onset_time2
                WHEN 'WMShapes1' THEN wms_prep_onset_time ELSE wms_prep_onset_time2 END
       - trigger_wait_rt_time_block AS start_ms,
       CASE run WHEN 'WMFaces1' THEN probe_onset_time WHEN 'WMFaces2' THEN probe_onset_time2
                WHEN 'WMShapes1' THEN wms_probe_onset_time ELSE wms_probe_onset_time2 END
       + 1500 - trigger_wait_rt_time_block AS end_ms
FROM corrected_lines JOIN conditions USING (run)
WHERE procedure_trial = label
UNION ALL
SELECT session_id, run, emotion, line_no, block, trial, sub_trial, 36,
       if(run LIKE '%2', reactivity_iti_onset_time2, reactivity_iti_onset_time)
       - trigger_wait_rt_time_block AS start_ms,
       start_ms + 500
FROM corrected_lines
WHERE run LIKE 'ThreatReactivity%' AND emotion IN ('C', 'S', 'F')
