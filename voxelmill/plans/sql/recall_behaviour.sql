-- uses: recall_trials
SELECT session_id, run, trial_type, count(*) AS n_trials, 100 * count(*) FILTER (rt > 0) / count(*) AS percent_response,
       avg(threat_rating) AS mean_rating, avg(rt) FILTER (rt > 0) AS mean_rt_ms
FROM recall_trials
GROUP BY ALL
