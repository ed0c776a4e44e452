-- uses: number_tokens
WITH steps AS (
    SELECT session_id, run, place + 1 AS t, value AS fdrms FROM number_tokens WHERE suffix = '_rel.rms'
    QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY session_id, run)
), cutoffs AS (
    SELECT session_id, run, q[2] + 1.5 * (q[2] - q[1]) AS cutoff
    FROM (SELECT session_id, run, quantile_cont(fdrms, [0.25, 0.75]) AS q FROM steps GROUP BY ALL)
)
SELECT *, fdrms > 0 AND fdrms >= cutoff - 1e-12 AS is_outlier
FROM (FROM steps UNION ALL SELECT session_id, run, 0, 0 FROM cutoffs) JOIN cutoffs USING (session_id, run)
