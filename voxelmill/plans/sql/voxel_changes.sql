-- uses: voxels
-- Every voxel's change from the volume before.
SELECT *, value - lag(value) OVER (PARTITION BY session_id, run, place ORDER BY t) AS change FROM voxels
