-- uses: automatic_mask_voxels
SELECT session_id, run, p2, p98, threshold, count(DISTINCT place)::INT AS n_mask,
       count(DISTINCT place) / max(n_voxels) AS mask_fraction, median(nullif(value, 0)) AS brain_median
FROM intensity_levels LEFT JOIN automatic_mask_voxels USING (session_id, run)
GROUP BY ALL
