-- uses: full_width_clean_log
SELECT * FROM full_width_clean_log
