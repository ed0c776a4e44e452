-- uses: intensity_levels
-- One row per volume and voxel of the run's automatic mask.
SELECT session_id, run, t, n_volumes, place, value
FROM voxels JOIN intensity_levels USING (session_id, run)
WINDOW series AS (PARTITION BY session_id, run, place)
QUALIFY avg(value) OVER series > 0 AND avg(value) OVER series >= threshold - 1e-9
