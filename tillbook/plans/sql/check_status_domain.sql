SELECT transaction_status, count(*) AS row_count
FROM archive_transactions
WHERE transaction_status NOT IN ('Completed', 'Cancelled/Return', 'Data Issue') GROUP BY 1
