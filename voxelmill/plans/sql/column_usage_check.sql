-- uses: log_lines, block_columns
WITH filled AS (
    SELECT block_name, log_column, count(*) AS filled
    FROM (SELECT procedure_block AS block_name, COLUMNS(*)::VARCHAR FROM log_lines)
         UNPIVOT (cell FOR log_column IN (COLUMNS(* EXCLUDE block_name)))
    GROUP BY ALL
)
SELECT block_name, log_column, is_expected,
       (SELECT count(*) FROM log_lines WHERE procedure_block = block_columns.block_name) AS n_rows,
       coalesce(filled, 0) AS n_filled,
       CASE WHEN NOT is_expected AND n_filled > 0 THEN 'unexpected'
            WHEN is_expected AND n_filled = 0 THEN 'never_filled' ELSE 'ok' END AS finding
FROM block_columns LEFT JOIN filled USING (block_name, log_column)
