WITH listed AS (
    SELECT customer_id, coalesce(sum(transaction_line_count), 0)::BIGINT AS lines,
        round(coalesce(sum(completed_sales_amount), 0), 2) AS sales,
        round(coalesce(sum(cancelled_amount), 0), 2) AS cancelled
    FROM archive_customers WHERE customer_id != 'UNKNOWN' GROUP BY 1
), actual AS (
    SELECT customer_id, count(*) AS lines,
        round(coalesce(sum(completed_sales_amount), 0), 2) AS sales,
        round(coalesce(sum(cancelled_amount), 0), 2) AS cancelled
    FROM archive_transactions WHERE customer_id != 'UNKNOWN' GROUP BY 1
)
SELECT customer_id,
    CASE WHEN listed.lines IS NULL THEN 'not_listed'
        WHEN actual.lines IS NULL THEN 'no_transactions'
        WHEN listed.lines != actual.lines OR abs(listed.sales - actual.sales) > 0.01
            OR abs(listed.cancelled - actual.cancelled) > 0.01 THEN 'mismatch' END AS finding,
    listed.lines AS listed_lines, actual.lines AS actual_lines,
    listed.sales::DOUBLE AS listed_sales, actual.sales::DOUBLE AS actual_sales,
    listed.cancelled::DOUBLE AS listed_cancelled, actual.cancelled::DOUBLE AS actual_cancelled
FROM listed FULL JOIN actual USING (customer_id)
WHERE finding IS NOT NULL
