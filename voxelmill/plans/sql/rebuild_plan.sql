-- uses: run_files
WITH RECURSIVE recipes (suffix, inputs) AS (
    VALUES ('_mc.nii.gz', ['.nii.gz']),
           ('_bet.nii.gz', ['_mc.nii.gz']),
           ('_SN_outliers.txt', ['.nii.gz', '_bet.nii.gz']),
           ('_all_outliers.txt', ['_bet.nii.gz', '_SN_outliers.txt']),
           ('_despike.nii.gz', ['_bet.nii.gz']),
           ('_ssmooth.nii.gz', ['_despike.nii.gz']),
           ('_csf.txt', ['_despike.nii.gz']),
           ('_wm.txt', ['_despike.nii.gz']),
           ('_outlier_regressors.txt', ['.nii.gz', '_all_outliers.txt']),
           ('_nuisance_regressors.txt', ['_csf.txt', '_wm.txt', '_outlier_regressors.txt', '_bet.nii.gz'])
), needs AS (
    SELECT session_id, run, recipe.suffix, unnest(recipe.inputs) AS input
    FROM (SELECT session_id, run, unnest((SELECT list(recipes) FROM recipes)) AS recipe
          FROM run_files WHERE suffix = '.nii.gz')
), direct AS (
    SELECT n.session_id, n.run, n.suffix,
           CASE WHEN max(made.modified_at) IS NULL THEN 'missing'
                WHEN max(made.modified_at) < max(used.modified_at) THEN 'outdated' END AS fault
    FROM needs n
    LEFT JOIN run_files made ON made.session_id = n.session_id AND made.run = n.run AND made.suffix = n.suffix
    LEFT JOIN run_files used ON used.session_id = n.session_id AND used.run = n.run AND used.suffix = n.input
    GROUP BY ALL
), stale (session_id, run, input) AS (
    SELECT session_id, run, suffix FROM direct WHERE fault IS NOT NULL
    UNION
    SELECT session_id, run, suffix FROM needs JOIN stale USING (session_id, run, input)
)
SELECT d.session_id, d.run, suffix, coalesce(fault, if(input IS NULL, 'fresh', 'upstream')) AS status
FROM direct d LEFT JOIN stale s ON s.session_id = d.session_id AND s.run = d.run AND input = suffix
