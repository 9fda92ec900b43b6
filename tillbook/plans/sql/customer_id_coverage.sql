-- uses: cleaned_lines
SELECT if(customer_id = 'UNKNOWN', 'Missing', 'Known') || ' Customer ID' AS customer_id_status,
    count(*) AS transaction_lines,
    round(sum(completed_sales_amount), 2)::DOUBLE AS completed_sales_amount
FROM cleaned_lines GROUP BY 1 ORDER BY 2 DESC, 1
