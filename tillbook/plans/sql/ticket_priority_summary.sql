SELECT priority, count(*) AS ticket_count, count(DISTINCT affected_report) AS affected_reports
FROM support_tickets WHERE priority IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
