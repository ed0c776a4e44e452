-- uses: motion_points
SELECT *, abs(abs_disp - lag(abs_disp) OVER (PARTITION BY session_id, run ORDER BY t)) AS rel_disp
FROM (
    SELECT session_id, run, t, 50 * (abs(rx) + abs(ry) + abs(rz)) + abs(tx) + abs(ty) + abs(tz) AS abs_disp
    FROM motion_points
)
