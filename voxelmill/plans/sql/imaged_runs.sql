-- The runs that have an image.
SELECT session_id, run, count(DISTINCT t)::INT AS n_volumes FROM bold_volumes GROUP BY ALL
