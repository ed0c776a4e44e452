-- uses: recall_trials
SELECT session_id, run,
       trial_type || unnest(['_Image', '_Response', '_ImageResponse']) || if(rt > 0, '_R', '_NR') AS ev_name, seq,
       (unnest([image_at, answer_at, image_at]) - zero_ms) / 1000 AS onset_s,
       unnest([image_ms, answer_ms, answer_at + answer_ms - image_at]) / 1000 AS duration_s,
       unnest([NULL, NULL, (answer_at + answer_ms) - (image_at + image_ms)]) / 1000 AS end_diff_s
FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, run, trial_type, rt > 0 ORDER BY line_no)::INT AS seq
    FROM recall_trials WHERE rt >= 0
)
