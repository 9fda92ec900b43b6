-- uses: duplicate_row_summary
SELECT ticket_id, category, affected_report, issue_summary, duplicate_row_summary.*
FROM support_tickets
JOIN duplicate_row_summary ON linked_metric = 'duplicate_row_rate_percent' AND is_duplicate_row
