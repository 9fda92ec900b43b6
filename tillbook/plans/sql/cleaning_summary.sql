-- uses: cleaned_lines, issue_log
WITH figures AS (
    SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
        count(*) AS cleaned_transaction_rows,
        27 AS total_columns_cleaned,
        count(*) FILTER (transaction_status = 'Completed') AS completed_rows,
        count(*) FILTER (transaction_status = 'Cancelled/Return') AS cancelled_return_rows,
        count(*) FILTER (transaction_status = 'Data Issue') AS data_issue_rows,
        count(*) FILTER (is_missing_customer_id) AS missing_customer_id_rows,
        count(*) FILTER (is_missing_description) AS missing_description_rows,
        count(*) FILTER (is_duplicate_row) AS duplicate_rows,
        count(*) FILTER (is_zero_or_negative_unit_price) AS zero_or_negative_unit_price_rows,
        count(DISTINCT invoice_no) AS unique_invoice_count,
        count(DISTINCT stock_code) AS unique_product_count,
        count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS known_customer_count,
        count(DISTINCT country) AS country_count,
        (SELECT count(*) FROM issue_log) AS data_quality_issue_records,
        round(coalesce(sum(completed_sales_amount), 0), 2) AS total_completed_sales_amount,
        round(coalesce(sum(cancelled_amount), 0), 2) AS total_cancelled_amount
    FROM cleaned_lines
)
SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT (value FOR metric IN (COLUMNS(*)))
