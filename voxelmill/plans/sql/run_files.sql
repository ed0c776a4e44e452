-- uses: run_labels
-- The work files whose name starts with a run label, with the rest of the name as suffix.
SELECT *, file_name[length(run) + 1:] AS suffix FROM work_files JOIN run_labels ON starts_with(file_name, run)
