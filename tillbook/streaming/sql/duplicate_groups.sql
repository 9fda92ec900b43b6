-- uses: cleaned_lines
SELECT first_src_pos, max(src_pos) AS last_src_pos, invoice_no, stock_code, copies,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM cleaned_lines WHERE is_duplicate_row GROUP BY ALL
