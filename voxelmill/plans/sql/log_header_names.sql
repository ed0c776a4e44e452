-- uses: header_cells
SELECT raw_name, clean_name, log_column, count(DISTINCT file_id) AS n_files FROM header_cells GROUP BY ALL
