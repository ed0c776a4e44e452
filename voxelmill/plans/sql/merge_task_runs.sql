-- uses: volumes
SELECT session_id, regexp_replace(run, '[0-9]', '') AS task,
       (row_number() OVER (PARTITION BY session_id, task ORDER BY run, t) - 1)::INT AS merged_t, run, t,
       t = min(t) OVER (PARTITION BY session_id, run) AS is_run_start, list_sum(vox)::BIGINT AS vox_sum
FROM volumes WHERE t >= 3
