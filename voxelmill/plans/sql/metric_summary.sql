-- uses: fd_outliers, dvars_outliers
WITH series AS (
    SELECT session_id, run, t, 'fd' AS metric, fd AS value, 3::DOUBLE AS cutoff, is_outlier FROM fd_outliers
    UNION ALL
    SELECT session_id, run, t, 'dvars', dvars, cutoff, is_outlier FROM dvars_outliers
)
SELECT session_id, run, metric, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, min(t) FILTER (highest - value <= 1e-9) AS peak_t, max(cutoff) AS cutoff,
       count(*) FILTER (is_outlier) AS n_outliers
FROM (SELECT *, max(value) OVER (PARTITION BY session_id, run, metric) AS highest
      FROM series WHERE t >= 1 AND value IS NOT NULL)
GROUP BY ALL
