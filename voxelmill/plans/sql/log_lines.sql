-- The trial log without copies of lines.
SELECT DISTINCT * FROM trial_log
