-- uses: voxels, mask_members
-- One row per volume and brain voxel.
SELECT * FROM voxels SEMI JOIN (FROM mask_members WHERE roi = 'brain') USING (session_id, run, place)
