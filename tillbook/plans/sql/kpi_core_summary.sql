-- uses: archive_kpis
SELECT total_transaction_lines, completed_transaction_lines, cancelled_return_lines,
    data_issue_lines, completed_invoice_count, total_completed_sales_amount,
    total_cancelled_amount, net_sales_after_cancellations,
    coalesce(average_order_value, 0) AS average_order_value,
    coalesce(cancellation_amount_rate_percent, 0) AS cancellation_amount_rate_percent,
    missing_customer_id_rows,
    coalesce(missing_customer_id_rate_percent, 0) AS missing_customer_id_rate_percent,
    duplicate_rows,
    coalesce(duplicate_row_rate_percent, 0) AS duplicate_row_rate_percent
FROM archive_kpis
