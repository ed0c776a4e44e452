-- uses: motion_24_parameters
SELECT session_id, run, t, abs(d_tx) + abs(d_ty) + abs(d_tz) + 50 * (abs(d_rx) + abs(d_ry) + abs(d_rz)) AS fd,
       coalesce(fd >= 3 - 1e-9, false) AS is_outlier
FROM motion_24_parameters
