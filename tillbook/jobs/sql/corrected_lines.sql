SELECT * EXCLUDE (source_file, received_at), NULL::BIGINT AS correction_id
FROM invoice_lines WHERE src_pos NOT IN (SELECT src_pos FROM line_corrections)
UNION ALL BY NAME
SELECT * EXCLUDE (corrected_at, is_void)
FROM line_corrections
QUALIFY row_number() OVER (PARTITION BY src_pos ORDER BY corrected_at DESC, correction_id DESC) = 1
    AND NOT is_void
