-- uses: cleaned_lines
SELECT * FROM cleaned_lines WHERE transaction_status = 'Completed'
