-- uses: cleaned_lines
WITH usual AS (
    SELECT customer_id, country FROM cleaned_lines WHERE country != '' GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
)
SELECT customer_id,
    coalesce(usual.country, 'UNKNOWN_DESCRIPTION') AS country,
    min(invoice_date) AS first_invoice_date,
    max(invoice_date) AS last_invoice_date,
    count(*) AS transaction_line_count,
    round(coalesce(sum(completed_sales_amount), 0), 2)::DOUBLE AS completed_sales_amount,
    round(coalesce(sum(cancelled_amount), 0), 2)::DOUBLE AS cancelled_amount
FROM cleaned_lines LEFT JOIN usual USING (customer_id)
WHERE customer_id != 'UNKNOWN'
GROUP BY customer_id, usual.country
