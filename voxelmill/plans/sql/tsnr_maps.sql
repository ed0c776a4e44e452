-- uses: voxels
SELECT session_id, run, x, y, z, avg(value) AS mean_value, stddev_pop(value) AS sd_value, max(value)::INT AS max_value,
       if(sd_value <= 0.001, 0, mean_value / sd_value) AS tsnr
FROM voxels
GROUP BY session_id, run, x, y, z
