-- uses: fd_outliers, dvars_outliers, scanner_noise_outliers
SELECT session_id, run, t, row_number() OVER (PARTITION BY session_id, run ORDER BY t)::INT AS outlier_no,
       dvars IS NOT NULL AS by_dvars, fd IS NOT NULL AS by_fd, peak IS NOT NULL AS by_noise
FROM (FROM dvars_outliers WHERE is_outlier)
FULL JOIN (FROM fd_outliers WHERE is_outlier) USING (session_id, run, t)
FULL JOIN scanner_noise_outliers USING (session_id, run, t)
