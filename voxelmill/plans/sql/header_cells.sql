-- uses: dropped_lines
-- Every header cell of every dropped log, with its clean name and its log column.
WITH raw AS (
    SELECT file_id, generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS raw_name
    FROM dropped_lines WHERE position = 0
), stripped AS (
    SELECT *, replace(replace(replace(raw_name, '[', ''), ']', ''), '.', '') AS bare FROM raw
), moved AS (
    SELECT *, CASE WHEN regexp_matches(bare,
                                       'prep2|probe2|ReactivityITI2|CSImageRecall2|RecallITI2|Threat2|ThreatResp2')
                   THEN regexp_replace(bare, '[0-9]', '') || regexp_extract(bare, '[0-9]') ELSE bare END AS label
    FROM stripped
), cleaned AS (
    SELECT *, CASE WHEN label LIKE 'SimpsonsITI4a%' THEN 'NedSimpson' || label[14:]
                   WHEN label LIKE 'SimpsonsITI4b%' THEN 'RodSimpson' || label[14:]
                   WHEN label LIKE 'SimpsonsITI5a%' THEN 'TodSimpson' || label[14:]
                   WHEN label LIKE 'SimpsonsITI5b%' THEN 'BazSimpson' || label[14:]
                   WHEN label LIKE 'LisaSimpsonITI%' THEN 'LisaSimpson' || label[15:]
                   ELSE label END AS clean_name
    FROM moved
)
SELECT file_id, cell_no, raw_name, clean_name, log_column
FROM cleaned
LEFT JOIN column_key ON replace(log_column, '_', '') = lower(clean_name) AND strlen(clean_name) = length(clean_name)
