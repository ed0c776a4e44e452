-- uses: motion_points
SELECT *, pow(COLUMNS('^(d_)?[rt][xyz]$'), 2) AS "sq_\0"
FROM (
    SELECT a.*, if(a.t = 0, 0, a.rx - b.rx) AS d_rx, if(a.t = 0, 0, a.ry - b.ry) AS d_ry,
           if(a.t = 0, 0, a.rz - b.rz) AS d_rz, if(a.t = 0, 0, a.tx - b.tx) AS d_tx,
           if(a.t = 0, 0, a.ty - b.ty) AS d_ty, if(a.t = 0, 0, a.tz - b.tz) AS d_tz
    FROM motion_points a LEFT JOIN motion_points b ON a.session_id = b.session_id AND a.run = b.run AND a.t = b.t + 1
)
