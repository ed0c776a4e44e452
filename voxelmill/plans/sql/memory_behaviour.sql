-- uses: log_lines
SELECT session_id, right(procedure_block, 1)::INT AS run_no, split_part(stimulus_trial, '_', 1) AS trial_type,
       count(*) AS n_trials, 100 * count(*) FILTER (memory_resp_rt > 0) / count(*) AS percent_response,
       100 * avg(memory_resp_acc) AS percent_correct,
       avg(memory_resp_rt) FILTER (memory_resp_acc = 1) AS mean_correct_rt_ms
FROM log_lines
WHERE procedure_block IN ('ExtinctionRecallMemory1', 'ExtinctionRecallMemory2')
  AND stimulus_trial IN ('CSPlus_Memory', 'CSMinus_Memory')
GROUP BY ALL
