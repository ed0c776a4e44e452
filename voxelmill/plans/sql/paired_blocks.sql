-- uses: block_lines
-- First and last sub-trials, paired by their position.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, run, ev_name, sub_trial ORDER BY line_no)::INT AS seq
    FROM block_lines
)
SELECT session_id, run, ev_name, seq, a.start_ms / 1000 AS onset_s, (b.end_ms - a.start_ms) / 1000 AS duration_s,
       a.line_no IS NOT NULL AND b.line_no IS NOT NULL AS pair_ok
FROM (FROM numbered WHERE sub_trial = 1) a
FULL JOIN (FROM numbered WHERE sub_trial = last_sub_trial) b USING (session_id, run, ev_name, seq)
