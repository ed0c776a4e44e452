-- uses: slice_differences
SELECT session_id, run, z, min(scaled_diff) AS min_scaled, avg(scaled_diff) AS mean_scaled,
       max(scaled_diff) AS max_scaled, first(t ORDER BY slice_diff DESC, t) FILTER (slice_diff > 0) AS worst_t
FROM slice_differences
GROUP BY ALL
