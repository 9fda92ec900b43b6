-- uses: cleaned_lines
SELECT country,
    count(*) AS cancelled_return_lines,
    round(sum(abs(line_revenue)), 2)::DOUBLE AS total_cancelled_amount
FROM cleaned_lines WHERE transaction_status = 'Cancelled/Return'
GROUP BY 1 ORDER BY 3 DESC, 1 LIMIT 10
