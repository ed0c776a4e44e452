-- uses: structural_voxels
WITH pairs AS (
    SELECT session_id, template_name, value AS a, vox[place + 1]::DOUBLE AS b
    FROM structural_voxels JOIN std_templates ON image_kind = 'to_' || template_name
), binned AS (
    SELECT session_id, template_name, count(*) OVER image AS n,
           least(31, floor(32 * (a - min(a) OVER image) / greatest(max(a) OVER image - min(a) OVER image, 1))) AS bin_a,
           least(31, floor(32 * (b - min(b) OVER image) / greatest(max(b) OVER image - min(b) OVER image, 1))) AS bin_b
    FROM pairs WINDOW image AS (PARTITION BY session_id, template_name)
), terms AS (
    SELECT session_id, template_name,
           p * ln(p / sum(p) OVER (PARTITION BY session_id, template_name, bin_a)
                    / sum(p) OVER (PARTITION BY session_id, template_name, bin_b)) AS term
    FROM (SELECT session_id, template_name, bin_a, bin_b, count(*) / max(n) AS p FROM binned GROUP BY ALL)
)
SELECT *
FROM (SELECT session_id, template_name, avg((a - b) * (a - b)) AS msq,
             CASE WHEN max(a) > min(a) AND max(b) > min(b) THEN corr(a, b) END AS cc
      FROM pairs GROUP BY ALL)
JOIN (SELECT session_id, template_name, sum(term) AS mi FROM terms GROUP BY ALL) USING (session_id, template_name)
