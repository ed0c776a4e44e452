-- uses: log_lines
-- The log with its blocks renamed, its accuracies recoded and the label of each task run.
WITH recoded AS (
    SELECT * REPLACE (
        CASE block WHEN 8 THEN 'GNGRun2' WHEN 9 THEN 'GNGRun3' ELSE procedure_block END AS procedure_block,
        CASE WHEN condition_log_level5 = 'Go' AND gng_cue_rt > 0 THEN 1
             WHEN condition_log_level5 = 'Go' AND gng_cue_rt = 0 THEN 0
             WHEN condition_log_level5 = 'NoGo' AND gng_cue_rt > 0 THEN 0
             WHEN condition_log_level5 = 'NoGo' AND gng_cue_rt = 0 THEN 1
             ELSE gng_cue_acc END AS gng_cue_acc,
        CASE WHEN condition_log_level5 = 'Go' AND jittered_iti_rt > 0 THEN 1
             WHEN condition_log_level5 = 'Go' AND jittered_iti_rt = 0 THEN 0
             WHEN condition_log_level5 = 'NoGo' AND jittered_iti_rt > 0 THEN 0
             WHEN condition_log_level5 = 'NoGo' AND jittered_iti_rt = 0 THEN 1
             ELSE jittered_iti_acc END AS jittered_iti_acc)
    FROM log_lines
)
SELECT *, gng_cue_acc + jittered_iti_acc AS gng_combined_acc,
       CASE WHEN gng_combined_acc > 0 THEN 1 WHEN gng_combined_acc = 0 THEN 0 END AS gng_acc,
       CASE WHEN regexp_full_match(procedure_block,
                                   '(ExtinctionRecall|ThreatReactivity|WMShapes|WMFaces)Run[12]|GNGRun[123]')
            THEN replace(procedure_block, 'Run', '') END AS run
FROM recoded
