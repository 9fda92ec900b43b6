-- uses: completed_lines, product_master
SELECT stock_code,
    product_description,
    count(*) AS completed_transaction_lines,
    sum(quantity)::DOUBLE AS units_sold,
    round(sum(line_revenue), 2)::DOUBLE AS total_completed_sales
FROM completed_lines LEFT JOIN product_master USING (stock_code)
GROUP BY 1, 2 ORDER BY 5 DESC, 1 LIMIT 10
