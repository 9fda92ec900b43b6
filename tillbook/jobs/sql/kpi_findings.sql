-- uses: monthly_kpi_summary, top_countries_by_sales, top_products_by_sales, customer_id_coverage
(SELECT 'Highest completed sales month' AS finding, invoice_year_month AS label,
    completed_sales_amount AS value FROM monthly_kpi_summary ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'Highest cancellation amount month', invoice_year_month, cancelled_amount
    FROM monthly_kpi_summary ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'Highest data issue row month', invoice_year_month, data_issue_rows
    FROM monthly_kpi_summary ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'Top country', country, total_completed_sales
    FROM top_countries_by_sales ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'Top product', stock_code, total_completed_sales
    FROM top_products_by_sales ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL
SELECT customer_id_status || ' share', customer_id_status,
    (100000 * cents // nullif(sum(cents) OVER (), 0) + 5) // 10 / 100
FROM (SELECT *, round(completed_sales_amount * 100)::HUGEINT AS cents FROM customer_id_coverage)
