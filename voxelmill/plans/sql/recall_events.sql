-- uses: recall_trials
SELECT session_id, run, trial_type || unnest(['_Image', '_Response', '_ImageResponse']) AS ev_name, seq,
       (unnest([image_at, answer_at, image_at]) - zero_ms) / 1000 AS onset_s,
       unnest([image_ms, answer_ms, image_ms + answer_ms]) / 1000 AS duration_s
FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, run, trial_type ORDER BY line_no)::INT AS seq
    FROM recall_trials
)
