-- uses: archive_kpis
WITH figures AS (
    SELECT total_transaction_lines AS raw_rows,
        total_transaction_lines AS cleaned_transaction_rows,
        completed_transaction_lines AS completed_rows,
        cancelled_return_lines AS cancelled_return_rows,
        data_issue_lines AS data_issue_rows,
        missing_customer_id_rows, duplicate_rows, unique_product_count, known_customer_count,
        country_count, total_completed_sales_amount, total_cancelled_amount,
        (SELECT count(*) FILTER (is_zero_or_negative_unit_price IN ('True', 'true', '1'))
            FROM archive_transactions) AS zero_or_negative_unit_price_rows,
        (SELECT count(DISTINCT invoice_no) FROM archive_transactions) AS unique_invoice_count,
        (SELECT count(*) FROM archive_issues) AS data_quality_issue_records
    FROM archive_kpis
)
SELECT name AS metric, metric_value::DOUBLE AS expected, value::DOUBLE AS actual,
    abs(metric_value - value)::DOUBLE AS difference,
    if(abs(metric_value - value) <= 0.01, 'PASS', 'FAIL') AS status
FROM (SELECT COLUMNS(*)::DECIMAL(32, 2) FROM figures) UNPIVOT (value FOR name IN (COLUMNS(*)))
LEFT JOIN archive_metrics ON archive_metrics.metric = name AND report_name = 'cleaning_summary'
