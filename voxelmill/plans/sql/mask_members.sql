-- The voxels that belong to each mask.
SELECT DISTINCT session_id, run, roi, place
FROM (SELECT session_id, run, roi, generate_subscripts(weights, 1) - 1 AS place, unnest(weights) AS weight
      FROM run_masks)
WHERE weight >= 0.5
