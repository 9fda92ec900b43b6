-- uses: cleaned_lines
SELECT transaction_status,
    count(*) AS issue_row_count,
    round(sum(line_revenue), 2)::DOUBLE AS raw_line_revenue_impact
FROM cleaned_lines WHERE transaction_status = 'Data Issue' GROUP BY 1
