-- uses: slice_variance_profile
SELECT session_id, run, x, y, z, var_samp(value) AS time_variance,
       sum(change * change) / nullif(count(*) - 1, 0) AS step_variance,
       coalesce(max(change * change) FILTER (t = worst_t), 0)::BIGINT AS worst_sq_diff
FROM voxel_changes JOIN slice_variance_profile USING (session_id, run, z)
WHERE t >= 1
GROUP BY ALL
