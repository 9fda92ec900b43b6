-- uses: cleaned_lines
SELECT invoice_no, field, min(value) AS lowest, max(value) AS highest,
    count(*) AS transaction_lines,
    round(coalesce(sum(completed_sales_amount), 0), 2)::DOUBLE AS completed_sales_amount
FROM (
    SELECT invoice_no, completed_sales_amount,
        unnest(['customer_id', 'country', 'invoice_day']) AS field,
        unnest([
            nullif(nullif(customer_id, 'UNKNOWN'), ''),
            nullif(country, ''),
            invoice_date::DATE::VARCHAR]) AS value
    FROM cleaned_lines WHERE invoice_no != ''
)
GROUP BY 1, 2 HAVING count(DISTINCT value) > 1
