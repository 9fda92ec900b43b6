SELECT ticket_id, category, priority, affected_report, linked_metric,
    coalesce(recommended_action, 'Review ticket manually.') AS recommended_action
FROM support_tickets LEFT JOIN ticket_playbook USING (linked_metric) ORDER BY 1
