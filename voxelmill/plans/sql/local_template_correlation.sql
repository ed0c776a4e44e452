-- uses: structural_voxels
WITH pairs AS (
    SELECT session_id, template_name, x, y, z, value AS a, vox[place + 1]::DOUBLE AS b, b > list_avg(vox) AS is_centre
    FROM structural_voxels JOIN std_templates ON image_kind = 'to_' || template_name
), members AS (
    SELECT session_id, template_name, x AS cx, y AS cy, z AS cz, x + dx AS x, y + dy AS y, z + dz AS z
    FROM pairs, range(-2, 3) AS along_x (dx), range(-2, 3) AS along_y (dy), range(-2, 3) AS along_z (dz)
    WHERE is_centre
), scores AS (
    SELECT session_id, template_name, cx, cy, cz, if(max(a) > min(a), corr(a, b), 0) AS score
    FROM members JOIN pairs USING (session_id, template_name, x, y, z)
    GROUP BY ALL HAVING max(b) > min(b)
), summed AS (
    SELECT session_id, template_name, count(*)::INT AS n_windows, avg(score) AS local_cc, min(score) AS worst_cc,
           min([cz, cy, cx]) FILTER (score <= least_score + 1e-9) AS worst
    FROM (SELECT *, min(score) OVER (PARTITION BY session_id, template_name) AS least_score FROM scores)
    GROUP BY ALL
)
SELECT session_id, template_name, coalesce(n_windows, 0) AS n_windows, local_cc, worst_cc,
       worst[3] AS worst_x, worst[2] AS worst_y, worst[1] AS worst_z
FROM (SELECT DISTINCT session_id, template_name FROM pairs) LEFT JOIN summed USING (session_id, template_name)
