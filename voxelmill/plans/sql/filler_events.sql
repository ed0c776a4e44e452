-- uses: corrected_lines
WITH shown AS (
    SELECT session_id, run, line_no, trigger_wait_rt_time_block AS zero_ms,
           unnest(['maggie', 'bart', 'homer', 'ned', 'marge', 'rod', 'tod', 'lisa', 'baz']) AS filler,
           unnest([maggie_simpson_onset_time, bart_simpson_onset_time, homer_simpson_onset_time,
                   ned_simpson_onset_time, marge_simpson_onset_time, rod_simpson_onset_time,
                   tod_simpson_onset_time, lisa_simpson_onset_time, baz_simpson_onset_time]) AS shown_at,
           unnest([maggie_simpson_onset_to_onset_time, bart_simpson_onset_to_onset_time,
                   homer_simpson_onset_to_onset_time, ned_simpson_onset_to_onset_time,
                   marge_simpson_onset_to_onset_time, rod_simpson_onset_to_onset_time,
                   tod_simpson_onset_to_onset_time, lisa_simpson_onset_to_onset_time,
                   baz_simpson_onset_to_onset_time]) AS shown_ms
    FROM corrected_lines WHERE run NOT LIKE 'GNG%'
)
SELECT session_id, run, 'Simpson' AS ev_name,
       row_number() OVER (PARTITION BY session_id, run ORDER BY line_no, shown_at, filler)::INT AS seq,
       filler, (shown_at - zero_ms) / 1000 AS onset_s, shown_ms / 1000 AS duration_s
FROM shown WHERE shown_at > 0
