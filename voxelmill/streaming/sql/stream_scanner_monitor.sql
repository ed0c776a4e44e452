-- uses: voxels
WITH slices AS (
    SELECT session_id, run, t, z, avg(value) AS signal FROM voxels GROUP BY ALL
), measured AS (
    SELECT session_id, run, t, avg(signal) AS signal, min(signal) AS dimmest FROM slices GROUP BY ALL
)
SELECT coalesce(site, 'unknown') AS site, date_trunc('hour', acquired_at) AS hour_start, count(*) AS n_volumes,
       avg(signal) AS mean_signal, count(*) FILTER (signal = 0) AS n_blank,
       count(*) FILTER (signal > 0 AND dimmest = 0) AS n_dropouts
FROM measured JOIN volumes USING (session_id, run, t) LEFT JOIN scan_sessions USING (session_id)
GROUP BY ALL
