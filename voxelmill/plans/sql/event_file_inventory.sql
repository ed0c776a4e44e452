SELECT file_id, session_id, task, file_name,
       CASE WHEN ends_with(file_name, '-EMPTY.txt') THEN 'empty_marker'
            WHEN ends_with(file_name, 'Onsets.txt') THEN 'done_marker' ELSE 'events' END AS file_role
FROM work_files
JOIN (SELECT unnest(['ExtinctionRecall', 'ThreatReactivity', 'WMShapes', 'WMFaces', 'GNG']) AS task)
  ON starts_with(file_name, task)
WHERE ends_with(file_name, '.txt') AND NOT regexp_matches(file_name, '/|csf|SN|wm|regressors|outliers')
