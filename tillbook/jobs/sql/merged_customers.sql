-- uses: customer_master
WITH earlier AS (
    SELECT * FROM (SELECT DISTINCT * FROM archive_customers WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), years AS (
    SELECT *, 1 AS year FROM earlier UNION ALL SELECT *, 2 FROM customer_master
)
SELECT customer_id,
    last(country ORDER BY year) AS country,
    min(first_invoice_date) AS first_invoice_date,
    max(last_invoice_date) AS last_invoice_date,
    sum(transaction_line_count)::BIGINT AS transaction_line_count,
    sum(completed_sales_amount::DECIMAL(32, 2))::DOUBLE AS completed_sales_amount,
    sum(cancelled_amount::DECIMAL(32, 2))::DOUBLE AS cancelled_amount,
    CASE sum(year) WHEN 1 THEN 'kept' WHEN 2 THEN 'inserted' ELSE 'updated' END AS change_type
FROM years GROUP BY 1
