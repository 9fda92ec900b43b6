-- uses: cleaned_lines
SELECT * EXCLUDE (raw_row_id, source_file, received_at, is_duplicate_row, copies, first_src_pos)
FROM cleaned_lines
