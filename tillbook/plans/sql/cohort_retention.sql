-- uses: completed_lines
WITH purchases AS (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM completed_lines WHERE customer_id != 'UNKNOWN'
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY 1
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, invoice_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    (100000 * active_customers // nullif(cohort_size, 0) + 5) // 10 / 100 AS retention_percent,
    round(coalesce(sum(completed_sales_amount), 0), 2)::DOUBLE AS completed_sales_amount
FROM purchases JOIN sizes USING (cohort) GROUP BY 1, 2, 3
