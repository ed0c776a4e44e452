-- uses: named_scans, run_labels
SELECT *, CASE WHEN status = 'kept' AND (scan_name = 'MPRAGE' OR scan_name IN (FROM run_labels))
               THEN lower(regexp_replace(scan_name, '[0-9]', '', 'g')) END AS folder
FROM (
    SELECT file_id, session_id, scan_name,
           CASE WHEN scan_name IS NULL THEN 'unnamed'
                WHEN contains(scan_name, 'DTI') THEN 'dropped'
                WHEN lead(file_id) OVER (PARTITION BY session_id, scan_name ORDER BY arrived_at, file_name, file_id)
                     IS NULL THEN 'kept'
                ELSE 'replaced' END AS status
    FROM named_scans
)
