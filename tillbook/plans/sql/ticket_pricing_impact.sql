-- uses: unit_price_issue_summary
SELECT ticket_id, category, affected_report, issue_summary, unit_price_issue_summary.*
FROM support_tickets
JOIN unit_price_issue_summary
    ON linked_metric = 'zero_or_negative_unit_price_rows' AND is_zero_or_negative_unit_price
