-- uses: event_file_inventory
WITH expected AS (
    SELECT session_id, task || unnest(range(1, n_runs + 1)) AS run, ev_name, ev_no
    FROM (SELECT DISTINCT session_id, unnest((SELECT list(task) FROM model_evs)) AS task FROM event_file_inventory)
    JOIN model_evs USING (task)
), found AS (
    SELECT *, list_contains(names, run || '_' || ev_name || '.txt') AS has_events,
           list_contains(names, run || '_' || ev_name || '-EMPTY.txt') AS has_marker
    FROM expected
    JOIN (SELECT session_id, list(file_name) AS names FROM event_file_inventory GROUP BY ALL) USING (session_id)
)
SELECT session_id, run, ev_name, ev_no,
       if(has_events, if(has_marker, 'conflict', 'present'), if(has_marker, 'empty', 'missing')) AS status,
       CASE status WHEN 'present' THEN 3 WHEN 'empty' THEN 10 END AS model_shape
FROM found
