-- uses: corrected_lines
SELECT session_id, line_no, procedure_block, gng_cue_acc, jittered_iti_acc, gng_combined_acc, gng_acc
FROM corrected_lines
