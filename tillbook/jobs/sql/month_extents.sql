-- uses: cleaned_lines
SELECT invoice_year_month, count(*) AS row_count,
    min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
    min(raw_row_id) AS min_raw_row_id, max(raw_row_id) AS max_raw_row_id
FROM cleaned_lines GROUP BY 1
