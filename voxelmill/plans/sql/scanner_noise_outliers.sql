-- uses: number_tokens
SELECT session_id, run, place AS t, count(*)::INT AS n_components, max(abs(value)) AS peak
FROM number_tokens
WHERE regexp_full_match(suffix, '_OutOfBody\.ica/report/t[0-9]+\.txt') AND (value > 6 OR value < -6)
GROUP BY ALL
