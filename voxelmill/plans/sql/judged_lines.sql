-- uses: header_cells
-- Every data line of the dropped logs with its verdict.
SELECT file_id, position,
       CASE WHEN any_value(len(cells)) <> count(*) THEN 'ragged'
            WHEN bool_or(log_column NOT IN ('procedure_block', 'procedure_trial', 'procedure_sub_trial', 'emotion',
                                            'condition_log_level5', 'stimulus_trial')
                         AND NOT regexp_full_match(cells[cell_no], '(-?[0-9]{1,9})?')) THEN 'mistyped'
            ELSE 'good' END AS verdict
FROM dropped_lines JOIN header_cells USING (file_id)
WHERE position > 0
GROUP BY file_id, position
