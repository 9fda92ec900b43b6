-- uses: cleaned_lines
SELECT src_pos, transaction_status, line_revenue, completed_sales_amount, cancelled_amount
FROM cleaned_lines
