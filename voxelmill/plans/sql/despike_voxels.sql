-- uses: despiked_voxels
SELECT session_id, run, x, y, z, count(*) FILTER (spikiness > 2.5)::INT AS n_spikes, max(spikiness) AS max_spikiness,
       avg(value) AS despiked_mean, stddev_pop(value) AS despiked_sd
FROM despiked_voxels
GROUP BY ALL
