-- uses: data_quality_kpi_summary, customer_id_coverage
SELECT ticket_id, category, affected_report, issue_summary,
    missing_customer_id_rows, missing_customer_id_rate_percent, customer_id_coverage.*
FROM support_tickets
JOIN data_quality_kpi_summary ON linked_metric = 'missing_customer_id_rate_percent'
LEFT JOIN customer_id_coverage ON customer_id_status = 'Missing Customer ID'
