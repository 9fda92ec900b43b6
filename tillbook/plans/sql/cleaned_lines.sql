-- Every raw line with all cleaned columns, its delivery and the size of its group of copies.
WITH trimmed AS (
    SELECT src_pos, source_file, received_at,
        regexp_replace(
            COLUMNS(* EXCLUDE (src_pos, source_file, received_at)),
            '^[\pZ\t-\r\x1c-\x1f\x{85}]+|[\pZ\t-\r\x1c-\x1f\x{85}]+$', '', 'g')
    FROM invoice_lines
), typed AS (
    SELECT src_pos, source_file, received_at,
        invoiceno AS invoice_no,
        stockcode AS stock_code,
        coalesce(nullif(description, ''), 'UNKNOWN_DESCRIPTION') AS description,
        CASE WHEN regexp_full_match(quantity, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(quantity AS DECIMAL(14, 3)) END AS quantity,
        CASE WHEN regexp_matches(invoicedate, '0000') THEN NULL
            WHEN regexp_full_match(invoicedate,
                '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(invoicedate,
                ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M'])
        END AS invoice_date,
        CASE WHEN regexp_full_match(unitprice, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(unitprice AS DECIMAL(14, 4)) END AS unit_price,
        CASE WHEN customerid IS NULL THEN 'UNKNOWN'
            WHEN regexp_full_match(customerid, '[+-]?\d{1,18}(\.\d*)?')
            THEN split_part(customerid, '.', 1)::BIGINT::VARCHAR
            ELSE customerid END AS customer_id,
        customerid IS NOT NULL AS has_customer_id,
        country
    FROM trimmed
)
SELECT row_number() OVER (ORDER BY src_pos) AS raw_row_id,
    *,
    CASE WHEN starts_with(invoice_no, 'C') OR quantity < 0 THEN 'Cancelled/Return'
        WHEN quantity = 0 OR coalesce(unit_price, 0) <= 0 OR invoice_date IS NULL THEN 'Data Issue'
        ELSE 'Completed' END AS transaction_status,
    (quantity::DECIMAL(20, 3) * unit_price)::DECIMAL(29, 7) AS line_revenue,
    if(transaction_status = 'Completed', line_revenue, 0) AS completed_sales_amount,
    if(transaction_status = 'Cancelled/Return', abs(line_revenue), 0) AS cancelled_amount,
    year(invoice_date)::INTEGER AS invoice_year,
    month(invoice_date)::INTEGER AS invoice_month,
    day(invoice_date)::INTEGER AS invoice_day,
    hour(invoice_date)::INTEGER AS invoice_hour,
    strftime(invoice_date, '%Y-%m') AS invoice_year_month,
    coalesce(starts_with(invoice_no, 'C'), false) AS is_cancelled_invoice,
    coalesce(quantity < 0, false) AS is_negative_quantity,
    coalesce(quantity = 0, false) AS is_zero_quantity,
    description = 'UNKNOWN_DESCRIPTION' AS is_missing_description,
    customer_id = 'UNKNOWN' AS is_missing_customer_id,
    invoice_date IS NULL AS is_invalid_invoice_date,
    coalesce(unit_price, 0) <= 0 AS is_zero_or_negative_unit_price,
    count(*) OVER equal_lines > 1 AS is_duplicate_row,
    count(*) OVER equal_lines AS copies,
    min(src_pos) OVER equal_lines AS first_src_pos
FROM typed
WINDOW equal_lines AS (PARTITION BY invoice_no, stock_code, description, quantity, invoice_date,
    unit_price, customer_id, country)
