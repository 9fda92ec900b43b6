-- uses: completed_lines
SELECT if(customer_id = 'UNKNOWN', 'Missing', 'Known') || ' Customer ID' AS customer_id_status,
    count(*) AS transaction_lines,
    round(sum(line_revenue), 2)::DOUBLE AS completed_sales_amount
FROM completed_lines GROUP BY 1 ORDER BY 3 DESC, 1
