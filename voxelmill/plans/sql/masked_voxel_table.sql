-- uses: brain_voxels
SELECT session_id, run, t, count(*) AS n_voxels, sum(value)::BIGINT AS total,
       sum(x * value) / nullif(total, 0) AS centre_x, sum(y * value) / nullif(total, 0) AS centre_y,
       sum(z * value) / nullif(total, 0) AS centre_z
FROM brain_voxels
GROUP BY session_id, run, t
