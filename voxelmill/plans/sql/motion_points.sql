-- The motion table without copies of rows.
SELECT DISTINCT session_id, run, t, rx, ry, rz, tx, ty, tz FROM motion_params
