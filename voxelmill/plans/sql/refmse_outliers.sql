-- uses: brain_voxels
WITH kept AS (
    SELECT session_id, run, t - 3 AS t, n_volumes - 3 AS n_volumes, place, value FROM brain_voxels WHERE t >= 3
), distances AS (
    SELECT session_id, run, t, avg(pow((value - middle) / level, 2)) AS ref_distance
    FROM kept
    JOIN (SELECT session_id, run, place, value AS middle FROM kept WHERE t = n_volumes // 2)
         USING (session_id, run, place)
    JOIN (SELECT session_id, run, median(value) AS level FROM kept WHERE value <> 0 GROUP BY ALL)
         USING (session_id, run)
    GROUP BY ALL
), steps AS (
    SELECT *, abs(ref_distance - lag(ref_distance) OVER (PARTITION BY session_id, run ORDER BY t)) AS step
    FROM distances
)
SELECT session_id, run, t, ref_distance, coalesce(step, 0) AS refmse, q[2] + 1.5 * (q[2] - q[1]) AS cutoff,
       coalesce(step > 0 AND step >= cutoff * (1 - 1e-9), false) AS is_outlier
FROM (SELECT *, quantile_cont(step, [0.25, 0.75]) OVER (PARTITION BY session_id, run) AS q FROM steps)
