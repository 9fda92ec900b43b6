-- uses: completed_lines
SELECT invoice_year_month,
    count(*) AS completed_transaction_lines,
    round(sum(line_revenue), 2)::DOUBLE AS monthly_completed_sales,
    (trunc(sum(line_revenue) * 1000)::HUGEINT // count(line_revenue) + 5) // 10 / 100
        AS avg_completed_line_value
FROM completed_lines GROUP BY 1 ORDER BY 1
