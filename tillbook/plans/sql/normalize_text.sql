-- uses: cleaned_lines
SELECT src_pos, invoice_no, stock_code, description, customer_id, has_customer_id, country
FROM cleaned_lines
