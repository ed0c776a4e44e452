-- uses: recall_trials
SELECT *, mean_plus - mean_minus AS rating_gap, avg(mean_plus - mean_minus) OVER () AS cohort_gap
FROM (
    SELECT subject_id, count(DISTINCT session_id) AS n_sessions, count(*) AS n_ratings,
           avg(threat_rating) FILTER (trial_type = 'CSPlus') AS mean_plus,
           avg(threat_rating) FILTER (trial_type = 'CSMinus') AS mean_minus
    FROM recall_trials WHERE threat_rating IS NOT NULL
    GROUP BY ALL
)
