-- uses: completed_lines
WITH medians AS (
    SELECT stock_code, unit_price AS median_unit_price FROM completed_lines
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY unit_price)
        = (count(*) OVER (PARTITION BY stock_code) + 1) // 2
)
SELECT src_pos, invoice_no, stock_code, unit_price, median_unit_price,
    if(unit_price > median_unit_price, 'high', 'low') AS direction
FROM completed_lines JOIN medians USING (stock_code)
WHERE unit_price > 10 * median_unit_price OR 10 * unit_price < median_unit_price
