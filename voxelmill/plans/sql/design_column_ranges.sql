-- uses: nuisance_regressors
SELECT session_id, run, column_no::INT AS column_no,
       coalesce(['csf', 'wm', 'rx', 'ry', 'rz', 'tx', 'ty', 'tz'][column_no], 'spike_' || (column_no - 8))
       AS column_label, n_columns, count(*)::INT AS n_points, (count(*) - count(cell))::INT AS n_missing,
       max(cell) - min(cell) AS peak_to_peak
FROM (
    SELECT *, if(column_no <= 8, [csf, wm, rx, ry, rz, tx, ty, tz][column_no],
                 if(spike_no = column_no - 8, 1, 0)) AS cell
    FROM (SELECT *, unnest(range(1, n_columns + 1)) AS column_no FROM nuisance_regressors)
)
GROUP BY ALL
