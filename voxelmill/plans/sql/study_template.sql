-- uses: structural_voxels
WITH scaled AS (
    SELECT template_name, subject_id, x, y, z,
           value / avg(if(value > 0, value, NULL)) OVER (PARTITION BY session_id, image_kind) AS share
    FROM structural_voxels JOIN std_templates ON image_kind = 'to_' || template_name
)
SELECT template_name, x, y, z, count(*) AS n_subjects, avg(value) AS mean_value, stddev_pop(value) AS sd_value,
       count(*) FILTER (value > 0) / count(*) AS brain_share
FROM (SELECT template_name, subject_id, x, y, z, avg(share) AS value FROM scaled WHERE share IS NOT NULL GROUP BY ALL)
GROUP BY ALL
