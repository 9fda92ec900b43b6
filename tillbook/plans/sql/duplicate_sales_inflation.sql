-- uses: cleaned_lines
SELECT invoice_year_month,
    count(*) FILTER (is_duplicate_row) AS flagged_rows,
    count(*) FILTER (src_pos != first_src_pos) AS surplus_rows,
    round(coalesce(sum(completed_sales_amount), 0), 2)::DOUBLE AS reported_sales,
    round(coalesce(sum(completed_sales_amount) FILTER (src_pos = first_src_pos), 0), 2)::DOUBLE
        AS deduplicated_sales,
    round(coalesce(sum(completed_sales_amount) FILTER (src_pos != first_src_pos), 0), 2)::DOUBLE
        AS inflation_amount
FROM cleaned_lines GROUP BY 1
