SELECT category, priority, count(*) AS ticket_count
FROM support_tickets GROUP BY 1, 2 ORDER BY 3 DESC, 2 NULLS FIRST, 1 NULLS FIRST
