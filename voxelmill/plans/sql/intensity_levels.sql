-- uses: voxels
-- The robust range of each run's non-zero values, and the threshold that follows from it.
SELECT session_id, run, quantile_cont(nullif(value, 0), 0.02) AS p2, quantile_cont(nullif(value, 0), 0.98) AS p98,
       p2 + 0.1 * (p98 - p2) AS threshold, max(nx * ny * nz) AS n_voxels
FROM voxels
GROUP BY session_id, run
