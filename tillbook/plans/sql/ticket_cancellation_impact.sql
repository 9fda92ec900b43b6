-- uses: transaction_status_summary
SELECT ticket_id, category, affected_report, issue_summary, transaction_status_summary.*
FROM support_tickets
JOIN transaction_status_summary
    ON linked_metric = 'total_cancelled_amount' AND transaction_status = 'Cancelled/Return'
