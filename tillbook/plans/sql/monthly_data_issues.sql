-- uses: cleaned_lines
SELECT invoice_year_month, count(*) AS data_issue_rows
FROM cleaned_lines WHERE transaction_status = 'Data Issue' GROUP BY 1 ORDER BY 2 DESC, 1
