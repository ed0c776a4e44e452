-- uses: structural_voxels
WITH slices AS (
    SELECT session_id, a.z, count(*) FILTER (a.value > 0 AND b.value > 0) AS shared,
           count(*) FILTER (a.value > 0 AND b.value <= 0) AS main, count(*) FILTER (a.value <= 0 AND b.value > 0) AS alt
    FROM (FROM structural_voxels WHERE image_kind = 't1') a
    JOIN (FROM structural_voxels WHERE image_kind = 'alt_mask') b USING (session_id, place)
    GROUP BY ALL
)
SELECT session_id, sum(shared)::BIGINT AS n_both, sum(main)::BIGINT AS n_main_only, sum(alt)::BIGINT AS n_alt_only,
       2 * n_both / nullif(2 * n_both + n_main_only + n_alt_only, 0) AS dice,
       first(z ORDER BY main + alt DESC, z) FILTER (main + alt > 0) AS worst_z
FROM slices
GROUP BY session_id
