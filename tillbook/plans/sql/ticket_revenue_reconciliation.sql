-- uses: executive_kpi_summary
SELECT ticket_id, category, affected_report, issue_summary,
    total_completed_sales_amount, total_cancelled_amount, net_sales_after_cancellations,
    (total_completed_sales_amount::DECIMAL(32, 2) - total_cancelled_amount::DECIMAL(32, 2))::DOUBLE
        AS recalculated_net_sales,
    if(recalculated_net_sales = net_sales_after_cancellations,
        'Net sales matches completed sales minus cancelled amount',
        'Net sales mismatch requires investigation') AS investigation_result
FROM support_tickets JOIN executive_kpi_summary ON linked_metric = 'net_sales_after_cancellations'
