-- uses: voxel_changes
SELECT session_id, run, t, z, avg(change * change) AS slice_diff, slice_diff / nullif(run_mean, 0) AS scaled_diff
FROM voxel_changes
JOIN (SELECT session_id, run, avg(value) AS run_mean FROM voxels GROUP BY ALL) USING (session_id, run)
WHERE t >= 1
GROUP BY session_id, run, t, z, run_mean
