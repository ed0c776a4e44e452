-- uses: spike_volumes, displacement_series, session_intake, scan_parameters
WITH lists AS (
    SELECT session_id, run, n_volumes, 100 * n_spikes / n_volumes AS percent_outliers,
           coalesce(string_agg(t, ' ' ORDER BY t) FILTER (by_fd), '') AS fd_list,
           coalesce(string_agg(t, ' ' ORDER BY t) FILTER (by_dvars), '') AS dvars_list,
           coalesce(string_agg(t, ' ' ORDER BY t) FILTER (by_noise), '') AS noise_list,
           coalesce(string_agg(t, ' ' ORDER BY t) FILTER (spike_no IS NOT NULL), '') AS all_list
    FROM spike_volumes GROUP BY ALL
), movement AS (
    SELECT session_id, run, avg(abs_disp) AS mean_abs, max(abs_disp) AS max_abs, avg(rel_disp) AS mean_rel,
           max(rel_disp) AS max_rel
    FROM displacement_series GROUP BY ALL
), headers AS (
    SELECT *, scan_name AS run FROM session_intake JOIN scan_parameters USING (file_id, session_id)
    WHERE status = 'kept'
)
SELECT session_id, run, n_volumes, file_id AS header_file_id, n_dynamics, repetition_ms, echo_time, flip_angle,
       orientation, 2::DOUBLE AS tr_s, 'ascending' AS slice_order, 3::DOUBLE AS fd_threshold,
       3::DOUBLE AS half_width_mm, mean_abs, max_abs, mean_rel, max_rel,
       fd_list, dvars_list, noise_list, all_list, percent_outliers
FROM lists LEFT JOIN movement USING (session_id, run) LEFT JOIN headers USING (session_id, run)
