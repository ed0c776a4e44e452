-- uses: named_scans, run_labels
WITH sessions AS (
    SELECT session_id, count(*) AS n_files, min(arrived_at) AS started FROM named_scans GROUP BY ALL
), needed AS (
    SELECT *, unnest((SELECT list(run) || ['MPRAGE'] FROM run_labels)) AS scan_name FROM sessions
), firsts AS (
    SELECT session_id, scan_name, min(arrived_at) AS first_at FROM named_scans GROUP BY ALL
)
SELECT session_id, n_files, count(first_at)::INT AS n_needed,
       coalesce(string_agg(scan_name, ',' ORDER BY scan_name) FILTER (first_at IS NULL), '') AS missing_scans,
       CASE WHEN count(first_at) = 13 THEN (epoch_us(max(first_at)) - epoch_us(min(started))) / 1e6 END AS wait_s
FROM needed LEFT JOIN firsts USING (session_id, scan_name)
GROUP BY session_id, n_files
