-- uses: intensity_normalisation
WITH distances AS (
    SELECT session_id, run, t, sqrt(avg(pow((value - middle) / brain_median, 2))) AS ref_distance
    FROM automatic_mask_voxels
    JOIN (SELECT session_id, run, place, value AS middle FROM automatic_mask_voxels WHERE t = n_volumes // 2)
         USING (session_id, run, place)
    JOIN intensity_normalisation USING (session_id, run)
    GROUP BY ALL
), steps AS (
    SELECT *, abs(ref_distance - lag(ref_distance) OVER (PARTITION BY session_id, run ORDER BY t)) AS step
    FROM distances
)
SELECT session_id, run, t, ref_distance, coalesce(step, 0) AS refrms, q[2] + 1.5 * (q[2] - q[1]) AS cutoff,
       coalesce(step > 0 AND step >= cutoff * (1 - 1e-9), false) AS is_outlier
FROM (SELECT *, quantile_cont(step, [0.25, 0.75]) OVER (PARTITION BY session_id, run) AS q FROM steps)
