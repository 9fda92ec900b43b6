-- uses: line_flags
SELECT raw_row_id, invoice_no, stock_code, description, customer_id, country, transaction_status,
    issue_type, issue_description
FROM line_flags WHERE raised
