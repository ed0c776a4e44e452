-- Every scanner export with the scan that its file name stands for.
WITH typed AS (
    SELECT *, 'DT' || subject_code || '_WIP_' AS marker,
           CASE WHEN contains(file_name, marker)
                THEN regexp_replace(file_name[instr(file_name, marker) + length(marker):], '\.PAR$', '') END AS typed
    FROM scan_headers
), cut AS (
    SELECT *, instr(typed, '_SENSE_') AS cut_at,
           replace(if(cut_at > 0 AND contains(typed[cut_at + 7:], '_'), left(typed, cut_at - 1), typed), '_', '')
           AS bare,
           if(contains(bare, 'RS'), 'Rest', replace(bare, 'WMFACE', 'WMFace')) AS stem
    FROM typed
)
SELECT file_id, session_id, file_name, arrived_at,
       CASE WHEN stem LIKE 'ExtRecall_' THEN 'ExtinctionRecall' || right(stem, 1)
            WHEN stem LIKE 'FaceReactivity_' THEN 'ThreatReactivity' || right(stem, 1)
            WHEN stem LIKE 'WMFace_' THEN 'WMFaces' || right(stem, 1)
            WHEN stem LIKE 'WMShape_' THEN 'WMShapes' || right(stem, 1)
            ELSE nullif(stem, '') END AS scan_name
FROM cut
