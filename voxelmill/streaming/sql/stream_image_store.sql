-- uses: volumes
-- For volumes that fit their run and do not contradict each other.
WITH placed AS (
    SELECT session_id, run, acquired_at,
           t + 1 = row_number() OVER (PARTITION BY session_id, run ORDER BY t) AS is_stored
    FROM volumes
)
SELECT session_id, run, (count(*) FILTER (is_stored))::INT AS n_volumes,
       max(acquired_at) FILTER (is_stored) AS last_acquired_at,
       (count(*) FILTER (NOT is_stored))::INT AS n_waiting, 0 AS n_refused
FROM placed
GROUP BY session_id, run
