-- uses: extract_events
WITH expected AS (
    SELECT session_id, task || unnest(range(1, n_runs + 1)) AS run, ev_name, ev_no
    FROM (SELECT DISTINCT session_id, unnest((SELECT list(DISTINCT task) FROM model_evs)) AS task FROM trial_log)
    JOIN model_evs USING (task)
)
SELECT session_id, run, ev_name, ev_no, count(seq) AS n_events, count(seq) = 0 AS is_empty,
       if(count(seq) = 0, 10, 3) AS model_shape
FROM expected LEFT JOIN extract_events USING (session_id, run, ev_name)
GROUP BY ALL
