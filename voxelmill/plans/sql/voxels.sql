-- uses: volumes
-- One row per volume and voxel.
SELECT *, (place % nx)::INT AS x, (place // nx % ny)::INT AS y, (place // (nx * ny))::INT AS z
FROM (
    SELECT session_id, run, t, n_volumes, nx, ny, nz, voxel_mm, generate_subscripts(vox, 1) - 1 AS place,
           unnest(vox)::DOUBLE AS value
    FROM volumes
)
