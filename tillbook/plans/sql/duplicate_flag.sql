-- uses: cleaned_lines
SELECT src_pos, copies, is_duplicate_row FROM cleaned_lines
