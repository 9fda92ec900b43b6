-- uses: cleaned_lines
-- Quotients are cut to thousandths in integers and then rounded, as "/" would give a double.
SELECT count(*) AS total_transaction_lines,
    count(*) FILTER (transaction_status = 'Completed') AS completed_transaction_lines,
    count(*) FILTER (transaction_status = 'Cancelled/Return') AS cancelled_return_lines,
    count(*) FILTER (transaction_status = 'Data Issue') AS data_issue_lines,
    count(DISTINCT invoice_no) FILTER (transaction_status = 'Completed') AS completed_invoice_count,
    round(sum(completed_sales_amount), 2)::DOUBLE AS total_completed_sales_amount,
    round(sum(cancelled_amount), 2)::DOUBLE AS total_cancelled_amount,
    round(sum(completed_sales_amount) - sum(cancelled_amount), 2)::DOUBLE
        AS net_sales_after_cancellations,
    ((round(sum(completed_sales_amount), 2) * 1000)::HUGEINT
        // nullif(completed_invoice_count, 0) + 5) // 10 / 100 AS average_order_value,
    ((round(sum(completed_sales_amount), 2) * 1000)::HUGEINT
        // nullif(completed_transaction_lines, 0) + 5) // 10 / 100 AS average_completed_line_value,
    ((round(sum(cancelled_amount), 2) * 10000000)::HUGEINT // nullif(
        ((round(sum(completed_sales_amount), 2) + round(sum(cancelled_amount), 2)) * 100)::HUGEINT,
        0) + 5) // 10 / 100 AS cancellation_amount_rate_percent,
    count(DISTINCT stock_code) AS unique_product_count,
    count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS known_customer_count,
    count(DISTINCT country) AS country_count,
    count(*) FILTER (is_missing_customer_id) AS missing_customer_id_rows,
    (100000 * missing_customer_id_rows // nullif(count(*), 0) + 5) // 10 / 100
        AS missing_customer_id_rate_percent,
    count(*) FILTER (is_duplicate_row) AS duplicate_rows,
    (100000 * duplicate_rows // nullif(count(*), 0) + 5) // 10 / 100 AS duplicate_row_rate_percent
FROM cleaned_lines
