SELECT raw_row_id, count(*) AS row_count, count(*) - 1 AS surplus_rows
FROM archive_transactions GROUP BY 1 HAVING count(*) > 1 OR raw_row_id IS NULL
