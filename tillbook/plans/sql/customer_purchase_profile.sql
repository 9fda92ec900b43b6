-- uses: completed_lines
WITH figures AS (
    SELECT customer_id,
        ((SELECT max(invoice_date)::DATE FROM completed_lines) - max(invoice_date)::DATE)::INTEGER
            AS recency_days,
        count(DISTINCT invoice_no) AS invoice_count,
        round(coalesce(sum(completed_sales_amount), 0), 2)::DOUBLE AS completed_sales_amount
    FROM completed_lines WHERE customer_id != 'UNKNOWN' GROUP BY 1
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY invoice_count) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY completed_sales_amount) - 1) // count(*) OVER ())::INTEGER
        AS value_score
FROM figures
