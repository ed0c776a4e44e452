-- uses: voxel_changes
SELECT session_id, run, t, avg(corrected) AS corrected_mean, avg(abs(corrected - value)) AS mean_abs_shift
FROM (SELECT *, if(t = 0, value, (1 - z / nz) * value + z / nz * (value - change)) AS corrected FROM voxel_changes)
GROUP BY ALL
