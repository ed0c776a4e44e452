-- uses: event_volume_overlap
WITH kernel AS (
    SELECT j, h / sum(h) OVER () AS h
    FROM (SELECT j, exp(-2 * j) * (pow(2 * j, 5) / 120 - pow(2 * j, 15) / (6 * 1307674368000)) AS h FROM range(17) r(j))
), grid AS (
    SELECT session_id, run, ev_name, unnest(range(n_volumes))::INT AS t, ev_no
    FROM imaged_runs JOIN model_evs ON task = regexp_replace(run, '[0-9]', '')
    WHERE session_id IN (SELECT session_id FROM trial_log)
), responses AS (
    SELECT session_id, run, ev_name, (t + j)::INT AS t, sum(h * covered_ms / 2000) AS response
    FROM (SELECT *, unnest(range(17)) AS j FROM event_volume_overlap) JOIN kernel USING (j)
    GROUP BY ALL
)
SELECT grid.*, coalesce(covered_ms, 0) / 2000 AS coverage, coalesce(response, 0) AS regressor
FROM grid
LEFT JOIN event_volume_overlap USING (session_id, run, ev_name, t)
LEFT JOIN responses USING (session_id, run, ev_name, t)
