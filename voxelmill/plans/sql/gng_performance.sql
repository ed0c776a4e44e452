-- uses: gng_trials
SELECT session_id, go_load, cue, count(*) AS n_trials, 100 * avg(gng_acc) AS percent_correct,
       100 * count(*) FILTER (gng_cue_rt > 0 OR jittered_iti_rt > 0) / count(*) AS percent_response,
       avg(gng_cue_rt) FILTER (gng_acc = 1 AND gng_cue_rt > 0) AS mean_correct_rt_ms
FROM gng_trials
GROUP BY ALL
