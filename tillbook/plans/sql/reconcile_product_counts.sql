WITH listed AS (
    SELECT stock_code, coalesce(sum(transaction_line_count), 0)::BIGINT AS lines,
        coalesce(sum(completed_line_count), 0)::BIGINT AS completed
    FROM archive_products WHERE stock_code IS NOT NULL GROUP BY 1
), actual AS (
    SELECT stock_code, count(*) AS lines,
        count(*) FILTER (transaction_status = 'Completed') AS completed
    FROM archive_transactions WHERE stock_code IS NOT NULL GROUP BY 1
)
SELECT stock_code,
    CASE WHEN listed.lines IS NULL THEN 'not_listed'
        WHEN actual.lines IS NULL THEN 'no_transactions'
        WHEN listed.lines != actual.lines OR listed.completed != actual.completed THEN 'mismatch'
    END AS finding,
    listed.lines AS listed_lines, actual.lines AS actual_lines,
    listed.completed AS listed_completed_lines, actual.completed AS actual_completed_lines
FROM listed FULL JOIN actual USING (stock_code)
WHERE finding IS NOT NULL
