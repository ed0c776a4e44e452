-- uses: structural_voxels
WITH labelled AS (
    SELECT session_id, x, y, z,
           CASE WHEN value IN (2, 41) THEN 'wm' WHEN value IN (4, 43) THEN 'csf' ELSE 'gm' END AS roi
    FROM structural_voxels WHERE image_kind = 'labels' AND value <> 0
), touched AS (
    SELECT session_id, x + unnest([1, -1, 0, 0, 0, 0]) AS x, y + unnest([0, 0, 1, -1, 0, 0]) AS y,
           z + unnest([0, 0, 0, 0, 1, -1]) AS z, roi, 1 AS neighbour
    FROM labelled
)
SELECT session_id, x, y, z, roi, count(neighbour) = 6 AS is_core
FROM labelled LEFT JOIN touched USING (session_id, x, y, z, roi)
GROUP BY ALL
