-- uses: cleaned_lines
SELECT date_trunc('hour', invoice_date) AS hour_start,
    count(*) AS transaction_lines,
    count(*) FILTER (transaction_status = 'Data Issue') AS data_issue_rows,
    count(*) FILTER (customer_id = 'UNKNOWN') AS missing_customer_id_rows,
    count(*) FILTER (received_at > invoice_date + INTERVAL 48 HOURS) AS late_rows,
    round(coalesce(sum(completed_sales_amount), 0), 2)::DOUBLE AS completed_sales_amount,
    round(coalesce(sum(cancelled_amount), 0), 2)::DOUBLE AS cancelled_amount
FROM cleaned_lines WHERE invoice_date IS NOT NULL GROUP BY 1
