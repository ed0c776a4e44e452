-- uses: fd_outliers
SELECT session_id, subject_id, row_number() OVER visits::INT AS visit_no, n_steps, mean_fd, n_outliers,
       lag(mean_fd) OVER visits AS previous_mean_fd,
       sum(mean_fd * n_steps) OVER earlier / sum(n_steps) OVER earlier AS earlier_mean_fd
FROM scan_sessions
JOIN (SELECT session_id, count(*) AS n_steps, avg(fd) AS mean_fd, count(*) FILTER (is_outlier) AS n_outliers
      FROM fd_outliers WHERE t >= 1 AND fd IS NOT NULL GROUP BY ALL) USING (session_id)
WINDOW visits AS (PARTITION BY subject_id ORDER BY scanned_at, session_id),
       earlier AS (visits ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
