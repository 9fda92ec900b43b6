WITH totals AS (
    SELECT coalesce(sum(completed_sales_amount), 0) AS sold,
        coalesce(sum(cancelled_amount), 0) AS credited,
        count(*) AS lines,
        count(*) FILTER (customer_id = 'UNKNOWN') AS anonymous,
        count(*) FILTER (is_duplicate_row IN ('True', 'true', '1')) AS copies,
        coalesce(sum(completed_sales_amount) FILTER (is_duplicate_row IN ('True', 'true', '1')), 0)
            AS sold_in_copies
    FROM archive_transactions
)
SELECT 'status' AS section, transaction_status AS metric, count(*)::DOUBLE AS value
FROM archive_transactions WHERE transaction_status IS NOT NULL GROUP BY 2
UNION ALL SELECT 'issue_type', issue_type, count(*)
    FROM archive_issues WHERE issue_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'revenue', 'completed_sales_amount', round(sold, 2) FROM totals
UNION ALL SELECT 'revenue', 'cancelled_amount', round(credited, 2) FROM totals
UNION ALL SELECT 'revenue', 'net_sales_after_cancellations', round(sold - credited, 2) FROM totals
UNION ALL SELECT 'customers', 'total_rows', lines FROM totals
UNION ALL SELECT 'customers', 'missing_customer_id_rows', anonymous FROM totals
UNION ALL SELECT 'customers', 'missing_customer_id_rate_percent',
    (100000 * anonymous // nullif(lines, 0) + 5) // 10 / 100 FROM totals
UNION ALL SELECT 'duplicates', 'row_count', copies FROM totals
UNION ALL SELECT 'duplicates', 'completed_sales_amount', sold_in_copies FROM totals
