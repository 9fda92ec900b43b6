-- uses: issue_log
SELECT issue_type, count(*) AS issue_count FROM issue_log GROUP BY 1 ORDER BY 2 DESC, 1
