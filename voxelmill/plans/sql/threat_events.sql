-- uses: paired_blocks
SELECT * FROM paired_blocks WHERE run LIKE 'Threat%'
