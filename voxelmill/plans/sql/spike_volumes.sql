-- uses: all_outliers
-- Every volume with its spike number, if it is an outlier, and the number of spikes in its run.
SELECT session_id, run, t, n_volumes, outlier_no AS spike_no, by_dvars, by_fd, by_noise,
       count(outlier_no) OVER (PARTITION BY session_id, run)::INT AS n_spikes
FROM volumes LEFT JOIN all_outliers USING (session_id, run, t)
