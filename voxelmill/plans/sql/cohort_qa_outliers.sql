-- uses: imaged_runs, fd_outliers, tsnr_maps, brain_voxels
WITH movement AS (
    SELECT session_id, run, avg(fd) AS mean_fd FROM fd_outliers WHERE t >= 1 GROUP BY ALL
), signal AS (
    SELECT session_id, run, median(tsnr) AS median_tsnr
    FROM tsnr_maps SEMI JOIN brain_voxels USING (session_id, run, x, y, z) GROUP BY ALL
), runs AS (
    SELECT session_id, run, coalesce(site, 'unknown') AS site, mean_fd, median_tsnr,
           quantile_cont(mean_fd, [0.25, 0.75]) OVER peers AS f,
           quantile_cont(median_tsnr, [0.25, 0.75]) OVER peers AS s
    FROM imaged_runs
    LEFT JOIN scan_sessions USING (session_id)
    LEFT JOIN movement USING (session_id, run)
    LEFT JOIN signal USING (session_id, run)
    WINDOW peers AS (PARTITION BY coalesce(site, 'unknown'), regexp_replace(run, '[0-9]', ''))
)
SELECT * EXCLUDE (f, s), f[2] + 1.5 * (f[2] - f[1]) AS fd_limit, s[1] - 1.5 * (s[2] - s[1]) AS tsnr_limit,
       coalesce(mean_fd > fd_limit + 1e-9, false) AS high_motion,
       coalesce(median_tsnr < tsnr_limit - 1e-9, false) AS low_tsnr
FROM runs
