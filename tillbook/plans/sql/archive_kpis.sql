-- The 18 executive KPIs of the archive as stored, from rounded totals.
WITH totals AS (
    SELECT count(*) AS total_transaction_lines,
        count(*) FILTER (transaction_status = 'Completed') AS completed_transaction_lines,
        count(*) FILTER (transaction_status = 'Cancelled/Return') AS cancelled_return_lines,
        count(*) FILTER (transaction_status = 'Data Issue') AS data_issue_lines,
        count(DISTINCT invoice_no) FILTER (transaction_status = 'Completed')
            AS completed_invoice_count,
        count(DISTINCT stock_code) AS unique_product_count,
        count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS known_customer_count,
        count(DISTINCT country) AS country_count,
        count(*) FILTER (customer_id = 'UNKNOWN') AS missing_customer_id_rows,
        count(*) FILTER (is_duplicate_row IN ('True', 'true', '1')) AS duplicate_rows,
        (round(coalesce(sum(completed_sales_amount), 0), 2) * 100)::HUGEINT AS sold,
        (round(coalesce(sum(cancelled_amount), 0), 2) * 100)::HUGEINT AS credited,
        10 * sold // nullif(completed_invoice_count, 0) AS per_order,
        10 * sold // nullif(completed_transaction_lines, 0) AS per_line,
        100000 * credited // nullif(sold + credited, 0) AS rate
    FROM archive_transactions
)
SELECT * EXCLUDE (sold, credited, per_order, per_line, rate),
    sold / 100 AS total_completed_sales_amount,
    credited / 100 AS total_cancelled_amount,
    (sold - credited) / 100 AS net_sales_after_cancellations,
    (per_order + 5 * sign(per_order)) // 10 / 100 AS average_order_value,
    (per_line + 5 * sign(per_line)) // 10 / 100 AS average_completed_line_value,
    (rate + 5 * sign(rate)) // 10 / 100 AS cancellation_amount_rate_percent,
    (100000 * missing_customer_id_rows // nullif(total_transaction_lines, 0) + 5) // 10 / 100
        AS missing_customer_id_rate_percent,
    (100000 * duplicate_rows // nullif(total_transaction_lines, 0) + 5) // 10 / 100
        AS duplicate_row_rate_percent
FROM totals
