-- uses: task_design_matrix, fd_outliers
SELECT session_id, run, ev_name, coalesce(n, 0) AS n_pairs, correlation
FROM (FROM task_design_matrix WHERE t = 0)
LEFT JOIN (
    SELECT session_id, run, ev_name, count(*) AS n,
           CASE WHEN count(*) >= 3 AND max(fd) - min(fd) >= 1e-9 AND max(regressor) - min(regressor) >= 1e-9
                THEN corr(regressor, fd) END AS correlation
    FROM task_design_matrix JOIN fd_outliers USING (session_id, run, t)
    WHERE t >= 1 AND fd IS NOT NULL
    GROUP BY ALL
) USING (session_id, run, ev_name)
