-- uses: cleaned_lines
SELECT is_zero_or_negative_unit_price,
    count(*) AS row_count,
    round(sum(line_revenue), 2)::DOUBLE AS raw_line_revenue
FROM cleaned_lines GROUP BY 1 ORDER BY 2 DESC, 1
