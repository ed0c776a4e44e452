-- uses: event_overlaps
SELECT session_id, run, ev_name, t, count(*) AS n_events, sum(overlap_ms)::BIGINT AS covered_ms
FROM event_overlaps WHERE overlap_ms > 0
GROUP BY ALL
