-- uses: event_overlaps, all_outliers
SELECT session_id, run, ev_name, count(*) AS n_events, count(*) FILTER (lost > 0) AS n_hit,
       count(*) FILTER (seen = 0) AS n_unseen, n_events - n_hit - n_unseen AS n_clean, sum(lost)::BIGINT AS lost_ms
FROM (
    SELECT session_id, run, ev_name, seq, sum(overlap_ms) AS seen, sum(if(outlier_no IS NULL, 0, overlap_ms)) AS lost
    FROM event_overlaps LEFT JOIN all_outliers USING (session_id, run, t)
    GROUP BY ALL
)
GROUP BY session_id, run, ev_name
