-- uses: voxels, mask_members
SELECT session_id, run, roi, t, count(*)::INT AS n_voxels, avg(value) AS mean_value
FROM voxels JOIN mask_members USING (session_id, run, place)
WHERE roi IN ('wm', 'csf')
GROUP BY ALL
