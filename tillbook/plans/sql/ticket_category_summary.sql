SELECT category,
    count(*) AS ticket_count,
    count(*) FILTER (priority = 'High') AS high_priority_count,
    count(DISTINCT affected_report) AS affected_reports
FROM support_tickets WHERE category IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 3 DESC, 1
