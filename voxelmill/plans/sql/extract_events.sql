-- uses: paired_blocks, gng_events, recall_events, filler_events
WITH found AS (
    (FROM paired_blocks QUALIFY bool_and(pair_ok) OVER (PARTITION BY session_id, run, ev_name))
    UNION ALL BY NAME FROM gng_events
    UNION ALL BY NAME FROM recall_events
    UNION ALL BY NAME FROM filler_events
)
SELECT session_id, run, ev_name, row_number() OVER (PARTITION BY session_id, run, ev_name ORDER BY seq)::INT AS seq,
       run[:-2] AS task, onset_s, duration_s, 1::DOUBLE AS amplitude
FROM found WHERE onset_s IS NOT NULL AND duration_s IS NOT NULL
