-- uses: booked_runs, nuisance_regressors, ev_status
WITH imaged AS (
    SELECT session_id, run, 100 * count(spike_no) / count(*) AS percent_outliers,
           count(csf + wm + rx + ry + rz + tx + ty + tz) = count(*) AS has_nuisance
    FROM nuisance_regressors GROUP BY ALL
), variables AS (
    SELECT session_id, run, count(*) FILTER (is_empty) AS n_empty, NOT bool_and(is_empty) AS has_events
    FROM ev_status GROUP BY ALL
), runs AS (
    SELECT *, coalesce(has_nuisance AND has_events AND has_brain, false) AS is_ready
    FROM booked_runs
    LEFT JOIN imaged USING (session_id, run)
    LEFT JOIN variables USING (session_id, run)
    LEFT JOIN (SELECT DISTINCT session_id, run, true AS has_brain FROM mask_members WHERE roi = 'brain')
         USING (session_id, run)
)
SELECT session_id, subject_id, count(percent_outliers)::INT AS n_imaged, coalesce(sum(n_empty), 56)::INT AS n_empty_evs,
       max(percent_outliers) AS worst_percent_outliers, count(*) FILTER (is_ready)::INT AS n_ready,
       coalesce(string_agg(run, ',' ORDER BY run) FILTER (NOT is_ready AND run <> 'Rest'), '') AS not_ready,
       n_ready = 11 AND n_imaged = 12 AS is_complete
FROM runs
GROUP BY session_id, subject_id
