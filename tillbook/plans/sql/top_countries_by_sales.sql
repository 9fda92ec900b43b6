-- uses: completed_lines
SELECT country,
    count(*) AS completed_transaction_lines,
    round(sum(line_revenue), 2)::DOUBLE AS total_completed_sales
FROM completed_lines GROUP BY 1 ORDER BY 3 DESC, 1 LIMIT 10
