-- uses: cleaned_lines
SELECT CASE grouping(invoice_year_month, country)
        WHEN 0 THEN 'month_country' WHEN 1 THEN 'month' WHEN 2 THEN 'country' ELSE 'total'
    END AS grain,
    invoice_year_month,
    country,
    count(*) AS transaction_lines,
    count(*) FILTER (customer_id = 'UNKNOWN') AS missing_customer_id_rows,
    count(DISTINCT invoice_no) FILTER (transaction_status = 'Completed') AS completed_invoice_count,
    count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS known_customer_count,
    round(sum(completed_sales_amount), 2)::DOUBLE AS completed_sales_amount,
    round(sum(cancelled_amount), 2)::DOUBLE AS cancelled_amount,
    round(sum(completed_sales_amount) - sum(cancelled_amount), 2)::DOUBLE
        AS net_sales_after_cancellations,
    (trunc(sum(completed_sales_amount) * 1000)::HUGEINT
        // nullif(completed_invoice_count, 0) + 5) // 10 / 100 AS average_order_value
FROM cleaned_lines GROUP BY CUBE (invoice_year_month, country) HAVING count(*) > 0
