-- uses: cleaned_lines
SELECT transaction_status,
    count(*) AS row_count,
    round(sum(completed_sales_amount), 2)::DOUBLE AS completed_sales_amount,
    round(sum(cancelled_amount), 2)::DOUBLE AS cancelled_amount
FROM cleaned_lines GROUP BY 1 ORDER BY 2 DESC, 1
