-- uses: executive_kpi_summary, monthly_kpi_summary, data_quality_kpi_summary
-- uses: transaction_status_summary, monthly_sales_trend, top_countries_by_sales
-- uses: top_products_by_sales, monthly_cancellations, data_issue_revenue_impact
-- uses: customer_id_coverage, data_quality_issue_summary, missing_customer_by_country
-- uses: completed_sales_by_customer_id_status, duplicate_row_summary, cancelled_returns_by_country
-- uses: unit_price_issue_summary, monthly_data_issues, top_issue_invoices
SELECT * FROM (VALUES
    ('executive_kpi_summary', (SELECT count(*) FROM executive_kpi_summary), 18),
    ('monthly_kpi_summary', (SELECT count(*) FROM monthly_kpi_summary), 9),
    ('data_quality_kpi_summary', (SELECT count(*) FROM data_quality_kpi_summary), 9),
    ('transaction_status_summary', (SELECT count(*) FROM transaction_status_summary), 4),
    ('monthly_sales_trend', (SELECT count(*) FROM monthly_sales_trend), 4),
    ('top_countries_by_sales', (SELECT count(*) FROM top_countries_by_sales), 3),
    ('top_products_by_sales', (SELECT count(*) FROM top_products_by_sales), 5),
    ('monthly_cancellations', (SELECT count(*) FROM monthly_cancellations), 3),
    ('data_issue_revenue_impact', (SELECT count(*) FROM data_issue_revenue_impact), 3),
    ('customer_id_coverage', (SELECT count(*) FROM customer_id_coverage), 3),
    ('data_quality_issue_summary', (SELECT count(*) FROM data_quality_issue_summary), 2),
    ('missing_customer_by_country', (SELECT count(*) FROM missing_customer_by_country), 2),
    ('completed_sales_by_customer_id_status',
        (SELECT count(*) FROM completed_sales_by_customer_id_status), 3),
    ('duplicate_row_summary', (SELECT count(*) FROM duplicate_row_summary), 3),
    ('cancelled_returns_by_country', (SELECT count(*) FROM cancelled_returns_by_country), 3),
    ('unit_price_issue_summary', (SELECT count(*) FROM unit_price_issue_summary), 3),
    ('monthly_data_issues', (SELECT count(*) FROM monthly_data_issues), 2),
    ('top_issue_invoices', (SELECT count(*) FROM top_issue_invoices), 2)
) AS sizes(report_name, row_count, column_count)
