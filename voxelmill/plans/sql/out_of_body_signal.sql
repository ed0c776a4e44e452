-- uses: brain_voxels
WITH slices AS (
    SELECT session_id, run, t, z, count(*) AS n, sum(value) AS summed, max(value) AS highest
    FROM voxels ANTI JOIN (FROM brain_voxels WHERE t = 0) USING (session_id, run, x, y)
    GROUP BY ALL
)
SELECT session_id, run, t, coalesce(sum(n), 0)::INT AS n_outside, sum(summed) / sum(n) AS outside_mean,
       max(highest)::INT AS outside_max, first(z ORDER BY summed DESC, z) AS peak_z
FROM (FROM volumes SEMI JOIN (FROM run_masks WHERE roi = 'brain') USING (session_id, run))
LEFT JOIN slices USING (session_id, run, t)
GROUP BY ALL
