-- uses: archive_validation
WITH by_status AS (
    SELECT 'completed_amount' AS rule,
        if(transaction_status = 'Completed', 'completed', 'other') AS detail,
        completed_sales_amount - if(detail = 'other', 0, line_revenue) AS error
    FROM archive_transactions
    UNION ALL
    SELECT 'cancelled_amount',
        if(transaction_status = 'Cancelled/Return', 'cancelled', 'other') AS detail,
        cancelled_amount - if(detail = 'other', 0, abs(line_revenue))
    FROM archive_transactions
), details(validation_name, detail, value) AS (
    SELECT 'status_domain', transaction_status, row_count::DOUBLE FROM check_status_domain
    UNION ALL SELECT 'row_id', 'nulls', row_count FROM check_row_id WHERE raw_row_id IS NULL
    UNION ALL SELECT 'row_id', 'duplicates', sum(surplus_rows) FROM check_row_id
    UNION ALL SELECT rule, detail, count(*) FROM by_status WHERE abs(error) > 0.01 GROUP BY 1, 2
    UNION ALL
    SELECT rule, column_name, count(*) FROM check_amount_rules
    WHERE rule = 'non_negative' GROUP BY 1, 2
    UNION ALL
    SELECT validation_name, 'violations', actual FROM archive_validation
    WHERE regexp_full_match(validation_name, 'line_revenue|\w+_flag|\w+_keys')
    UNION ALL SELECT 'summary:' || metric, 'difference', difference FROM reconcile_cleaning_summary
    UNION ALL SELECT 'kpi:' || metric, 'difference', difference FROM reconcile_executive_kpis
)
SELECT validation_name, severity, detail, value
FROM archive_validation JOIN details USING (validation_name)
WHERE status = 'FAIL' AND (value > 0 OR detail = 'difference')
