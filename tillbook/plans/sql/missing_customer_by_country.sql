-- uses: cleaned_lines
SELECT country, count(*) AS missing_customer_rows
FROM cleaned_lines WHERE customer_id = 'UNKNOWN' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
