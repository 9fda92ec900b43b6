-- uses: cleaned_lines
SELECT * EXCLUDE (src_pos, source_file, received_at, copies, first_src_pos) FROM cleaned_lines
