-- uses: brain_voxels
WITH scales AS (
    SELECT session_id, run, 0.1 * (quantile_cont(value, 0.98) - quantile_cont(value, 0.02)) AS brightness
    FROM brain_voxels GROUP BY ALL
), steps AS (
    SELECT *, k % 3 - 1 AS dx, k // 3 % 3 - 1 AS dy, k // 9 - 1 AS dz
    FROM (SELECT *, unnest(range(27)) AS k FROM brain_voxels JOIN scales USING (session_id, run))
), weighted AS (
    SELECT a.session_id, a.run, a.t, a.x, a.y, a.z, b.value,
           pow(0.5, (dx * dx + dy * dy + dz * dz) * pow(a.voxel_mm / 3, 2))
           * if(brightness = 0, 1, exp(-pow((a.value - b.value) / brightness, 2))) AS weight
    FROM steps a
    JOIN brain_voxels b ON a.session_id = b.session_id AND a.run = b.run AND a.t = b.t
                       AND b.x = a.x + dx AND b.y = a.y + dy AND b.z = a.z + dz
)
SELECT session_id, run, x, y, z, avg(smoothed) AS smooth_mean, stddev_pop(smoothed) AS smooth_sd
FROM (SELECT session_id, run, t, x, y, z, sum(weight * value) / sum(weight) AS smoothed FROM weighted GROUP BY ALL)
GROUP BY ALL
