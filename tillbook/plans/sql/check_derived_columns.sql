WITH sides AS (
    SELECT raw_row_id, unnest([
        ['transaction_status', transaction_status,
            CASE WHEN starts_with(invoice_no, 'C') OR quantity < 0 THEN 'Cancelled/Return'
                WHEN quantity = 0 OR coalesce(unit_price, 0) <= 0 OR invoice_date IS NULL
                THEN 'Data Issue' ELSE 'Completed' END],
        ['invoice_year', invoice_year::VARCHAR, year(invoice_date)::VARCHAR],
        ['invoice_month', invoice_month::VARCHAR, month(invoice_date)::VARCHAR],
        ['invoice_day', invoice_day::VARCHAR, day(invoice_date)::VARCHAR],
        ['invoice_hour', invoice_hour::VARCHAR, hour(invoice_date)::VARCHAR],
        ['invoice_year_month', invoice_year_month, strftime(invoice_date, '%Y-%m')],
        ['is_cancelled_invoice', is_cancelled_invoice, (invoice_no LIKE 'C%' IS TRUE)::VARCHAR],
        ['is_negative_quantity', is_negative_quantity, (quantity < 0 IS TRUE)::VARCHAR],
        ['is_zero_quantity', is_zero_quantity, (quantity = 0 IS TRUE)::VARCHAR],
        ['is_missing_description', is_missing_description,
            (description = 'UNKNOWN_DESCRIPTION' IS TRUE)::VARCHAR],
        ['is_missing_customer_id', is_missing_customer_id,
            (customer_id = 'UNKNOWN' IS TRUE)::VARCHAR],
        ['is_invalid_invoice_date', is_invalid_invoice_date, (invoice_date IS NULL)::VARCHAR],
        ['is_zero_or_negative_unit_price', is_zero_or_negative_unit_price,
            (coalesce(unit_price, 0) <= 0)::VARCHAR],
        ['is_duplicate_row', is_duplicate_row, (copies > 1)::VARCHAR]
    ]) AS side
    FROM (
        SELECT *, count(*) OVER (PARTITION BY invoice_no, stock_code, description, quantity,
            invoice_date, unit_price, customer_id, country) AS copies
        FROM archive_transactions
    )
)
SELECT raw_row_id, side[1] AS column_name, side[2] AS stored_value, side[3] AS expected_value
FROM sides
WHERE side[3] IS DISTINCT FROM
    if(starts_with(side[1], 'is_'), (side[2] IN ('True', 'true', '1') IS TRUE)::VARCHAR, side[2])
