-- One row per structural image and voxel.
SELECT *, (place % nx)::INT AS x, (place // nx % ny)::INT AS y, (place // (nx * ny))::INT AS z
FROM (
    SELECT * EXCLUDE vox, generate_subscripts(vox, 1) - 1 AS place, unnest(vox)::DOUBLE AS value
    FROM (SELECT DISTINCT * FROM anat_images)
)
