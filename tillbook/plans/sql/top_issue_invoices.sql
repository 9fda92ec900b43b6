-- uses: issue_log
SELECT invoice_no, count(*) AS issue_records FROM issue_log GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
