-- uses: motion_points
-- Rodrigues' formula gives each rotation's matrix, whose entries weigh sqrt(80^2 / 5) against the shifts.
WITH angles AS (
    SELECT *, sqrt(rx * rx + ry * ry + rz * rz) AS angle, cos(angle) AS c,
           if(angle = 0, 1, sin(angle) / angle) AS s, if(angle = 0, 0.5, 2 * (sin(angle / 2) / angle) ** 2) AS v
    FROM motion_points
), entries AS (
    SELECT session_id, run, t, count(*) OVER (PARTITION BY session_id, run) // 2 AS middle,
           list_transform([c + v * rx * rx, v * rx * ry - s * rz, v * rx * rz + s * ry,
                           v * rx * ry + s * rz, c + v * ry * ry, v * ry * rz - s * rx,
                           v * rx * rz - s * ry, v * ry * rz + s * rx, c + v * rz * rz],
                          lambda entry: entry * 80 / sqrt(5)) || [tx, ty, tz] AS entries
    FROM angles
), poses AS (
    SELECT *, if(list_count(entries) = 12, entries, NULL) AS pose FROM entries
), series AS (
    SELECT session_id, run, here.t,
           if(here.t = 0, 0, list_distance(here.pose, lag(here.pose) OVER in_order)) AS fdrms,
           list_distance(here.pose, centre.pose) AS abs_rms
    FROM poses AS here JOIN (FROM poses WHERE t = middle) AS centre USING (session_id, run)
    WINDOW in_order AS (PARTITION BY session_id, run ORDER BY here.t)
), cutoffs AS (
    SELECT session_id, run, q[2] + 1.5 * (q[2] - q[1]) AS cutoff
    FROM (SELECT session_id, run, quantile_cont(fdrms, [0.25, 0.75]) FILTER (t > 0) AS q FROM series GROUP BY ALL)
)
SELECT *, coalesce(fdrms > 1e-5 AND fdrms >= cutoff - 1e-9, false) AS is_outlier
FROM series JOIN cutoffs USING (session_id, run)
