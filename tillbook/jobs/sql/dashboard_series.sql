-- uses: monthly_kpi_summary, top_countries_by_sales, top_products_by_sales
-- uses: data_quality_issue_summary, customer_id_coverage
WITH curves(series, label, value) AS (
    SELECT 'monthly_completed_sales', invoice_year_month, completed_sales_amount
    FROM monthly_kpi_summary
    UNION ALL
    SELECT 'monthly_net_sales_after_cancellations', invoice_year_month,
        net_sales_after_cancellations
    FROM monthly_kpi_summary
), bars(series, label, value) AS (
    SELECT 'top_countries_by_sales', country, total_completed_sales FROM top_countries_by_sales
    UNION ALL
    SELECT 'top_products_by_sales', stock_code || ' - ' || left(product_description, 35),
        total_completed_sales
    FROM top_products_by_sales
    UNION ALL
    SELECT 'data_quality_issue_summary', issue_type, issue_count FROM data_quality_issue_summary
    UNION ALL
    SELECT 'completed_sales_by_customer_id_status', customer_id_status, completed_sales_amount
    FROM customer_id_coverage
)
SELECT series, (row_number() OVER (PARTITION BY series ORDER BY label))::INTEGER AS position,
    label, value
FROM curves WHERE label IS NOT NULL
UNION ALL
SELECT series, (row_number() OVER (PARTITION BY series ORDER BY value, label))::INTEGER,
    label, value
FROM bars
