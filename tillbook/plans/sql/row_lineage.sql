SELECT src_pos, row_number() OVER (ORDER BY src_pos) AS raw_row_id, source_file FROM invoice_lines
