-- uses: fd_outliers
WITH stretches AS (
    SELECT session_id, run, count(*) AS length
    FROM (SELECT *, t - row_number() OVER (PARTITION BY session_id, run ORDER BY t) AS stretch
          FROM fd_outliers WHERE t >= 1 AND fd IS NOT NULL AND NOT is_outlier)
    GROUP BY session_id, run, stretch
)
SELECT session_id, run, count(*) AS n_points, count(*) FILTER (is_outlier) AS n_alerts,
       min(t) FILTER (is_outlier) AS first_alert_t, max(fd) FILTER (t >= 1) AS max_fd,
       coalesce(max(longest), 0)::INT AS longest_calm
FROM fd_outliers
LEFT JOIN (SELECT session_id, run, max(length) AS longest FROM stretches GROUP BY ALL) USING (session_id, run)
GROUP BY ALL
