SELECT ticket_id, category, priority, affected_report, issue_summary, linked_metric, current_status
FROM support_tickets WHERE priority = 'High' ORDER BY 1
