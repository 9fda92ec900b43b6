-- uses: archive_validation
SELECT status, severity, count(*) AS validation_count
FROM archive_validation GROUP BY 1, 2 ORDER BY 1, 2
