-- uses: cleaned_lines
SELECT is_duplicate_row,
    count(*) AS row_count,
    round(sum(completed_sales_amount), 2)::DOUBLE AS completed_sales_amount
FROM cleaned_lines GROUP BY 1 ORDER BY 2 DESC, 1
