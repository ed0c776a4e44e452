-- uses: brain_voxels
WITH levels AS (
    SELECT session_id, run, quantile_cont(value, [0.02, 0.98]) AS p FROM brain_voxels WHERE value <> 0 GROUP BY ALL
), masked AS (
    SELECT session_id, run, t, value, value - lag(value) OVER (series ORDER BY t) AS change
    FROM brain_voxels JOIN levels USING (session_id, run)
    WINDOW series AS (PARTITION BY session_id, run, place)
    QUALIFY avg(value) OVER series > 0 AND avg(value) OVER series >= p[1] + 0.1 * (p[2] - p[1]) - 1e-9
), steps AS (
    SELECT session_id, run, t, 1000 / level * sqrt(avg(change * change)) AS step
    FROM masked
    JOIN (SELECT session_id, run, median(value) AS level FROM masked WHERE value <> 0 GROUP BY ALL)
         USING (session_id, run)
    GROUP BY session_id, run, t, level
)
SELECT session_id, run, t, coalesce(step, 0) AS dvars, q[2] + 1.5 * (q[2] - q[1]) AS cutoff,
       coalesce(step > 0 AND step >= cutoff * (1 - 1e-9), false) AS is_outlier
FROM (SELECT *, quantile_cont(step, [0.25, 0.75]) OVER (PARTITION BY session_id, run) AS q FROM steps)
