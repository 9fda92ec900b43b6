-- uses: cleaned_lines, completed_lines
SELECT credit.src_pos, credit.customer_id, credit.stock_code, credit.cancelled_amount,
    CASE WHEN credit.customer_id = 'UNKNOWN' OR credit.stock_code IS NULL
            OR credit.invoice_date IS NULL THEN 'untraceable'
        WHEN sale.src_pos IS NULL THEN 'no_sale' ELSE 'matched' END AS outcome,
    sale.src_pos AS sale_src_pos,
    sale.invoice_no AS sale_invoice_no,
    (credit.invoice_date::DATE - sale.invoice_date::DATE)::INTEGER AS days_since_sale
FROM cleaned_lines AS credit
LEFT JOIN completed_lines AS sale ON sale.customer_id != 'UNKNOWN'
    AND sale.customer_id = credit.customer_id AND sale.stock_code = credit.stock_code
    AND sale.invoice_date <= credit.invoice_date
WHERE credit.transaction_status = 'Cancelled/Return'
QUALIFY row_number() OVER (
    PARTITION BY credit.src_pos ORDER BY sale.invoice_date DESC, sale.src_pos DESC
) = 1
