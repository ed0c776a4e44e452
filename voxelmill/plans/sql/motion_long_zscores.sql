-- uses: motion_points
SELECT session_id, run, t, param, if(param LIKE 'r_', 'rotation', 'translation') AS motion_kind, t + 1 AS volume_no,
       raw_value,
       CASE WHEN min(raw_value) OVER series = max(raw_value) OVER series THEN raw_value - raw_value
            ELSE (raw_value - avg(raw_value) OVER series) / stddev_pop(raw_value) OVER series END AS z_score
FROM motion_points UNPIVOT INCLUDE NULLS (raw_value FOR param IN (rx, ry, rz, tx, ty, tz))
WINDOW series AS (PARTITION BY session_id, run, param)
