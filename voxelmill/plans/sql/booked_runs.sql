-- uses: run_labels
-- Every run that the roster calls for.
SELECT session_id, subject_id, unnest((SELECT list(run) FROM run_labels)) AS run FROM scan_sessions
