-- The functional volumes without copies, each with the length of its run.
SELECT *, count(*) OVER (PARTITION BY session_id, run)::INT AS n_volumes
FROM (SELECT DISTINCT ON (session_id, run, t) * FROM bold_volumes)
