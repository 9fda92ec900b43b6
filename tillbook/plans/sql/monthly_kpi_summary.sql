-- uses: cleaned_lines
SELECT invoice_year_month,
    count(*) AS total_transaction_lines,
    count(*) FILTER (transaction_status = 'Completed') AS completed_transaction_lines,
    count(DISTINCT invoice_no) FILTER (transaction_status = 'Completed') AS completed_invoice_count,
    round(sum(completed_sales_amount), 2)::DOUBLE AS completed_sales_amount,
    round(sum(cancelled_amount), 2)::DOUBLE AS cancelled_amount,
    round(sum(completed_sales_amount) - sum(cancelled_amount), 2)::DOUBLE
        AS net_sales_after_cancellations,
    (trunc(sum(completed_sales_amount) * 1000)::HUGEINT
        // nullif(completed_invoice_count, 0) + 5) // 10 / 100 AS average_order_value,
    count(*) FILTER (transaction_status = 'Data Issue') AS data_issue_rows
FROM cleaned_lines GROUP BY 1 ORDER BY 1 NULLS FIRST
