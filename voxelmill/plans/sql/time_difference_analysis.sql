-- uses: voxel_changes
SELECT *, global_mean / nullif(avg(global_mean) OVER whole_run, 0) AS scaled_mean,
       volume_diff / nullif(avg(global_mean) OVER whole_run, 0) AS scaled_diff
FROM (SELECT session_id, run, t, avg(value) AS global_mean, avg(change * change) AS volume_diff
      FROM voxel_changes GROUP BY ALL)
WINDOW whole_run AS (PARTITION BY session_id, run)
