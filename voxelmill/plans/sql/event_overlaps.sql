-- uses: extract_events, imaged_runs
-- Every event of an imaged run against every volume of that run, with their overlap in milliseconds.
SELECT session_id, run, ev_name, seq, t::INT AS t,
       greatest(0, least(round((onset_s + duration_s) * 1000), 2000 * (t + 1))
                   - greatest(round(onset_s * 1000), 2000 * t))::BIGINT AS overlap_ms
FROM (SELECT *, unnest(range(n_volumes)) AS t FROM extract_events JOIN imaged_runs USING (session_id, run))
