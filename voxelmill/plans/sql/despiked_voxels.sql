-- uses: brain_voxels
-- Every brain voxel's value after despiking, with its spikiness.
WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY session_id, run, place) AS centre FROM brain_voxels
), scaled AS (
    SELECT *, 1.4826 * median(abs(value - centre)) OVER (PARTITION BY session_id, run, place) AS deviation FROM centred
)
SELECT * REPLACE (
    if(spikiness > 2.5, centre + sign(value - centre) * deviation * (2.5 + 1.5 * tanh((spikiness - 2.5) / 1.5)), value)
    AS value)
FROM (SELECT *, if(deviation = 0, 0, abs(value - centre) / deviation) AS spikiness FROM scaled)
