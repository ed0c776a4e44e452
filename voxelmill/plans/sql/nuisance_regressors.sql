-- uses: spike_volumes, tissue_mean_series
SELECT session_id, run, t, fluid.mean_value AS csf, white.mean_value AS wm, rx, ry, rz, tx, ty, tz, spike_no,
       8 + n_spikes AS n_columns
FROM spike_volumes
LEFT JOIN (FROM tissue_mean_series WHERE roi = 'csf') fluid USING (session_id, run, t)
LEFT JOIN (FROM tissue_mean_series WHERE roi = 'wm') white USING (session_id, run, t)
LEFT JOIN motion_points USING (session_id, run, t)
