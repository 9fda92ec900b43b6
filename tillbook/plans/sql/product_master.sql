-- uses: cleaned_lines
WITH usual AS (
    SELECT stock_code, description FROM cleaned_lines GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
)
SELECT stock_code,
    usual.description AS product_description,
    'Retail Product' AS product_category,
    sign(sum(unit_price))
        * ((trunc(abs(sum(unit_price)) * 1000)::HUGEINT // count(unit_price) + 5) // 10) / 100
        AS avg_unit_price,
    round(min(unit_price), 2)::DOUBLE AS min_unit_price,
    round(max(unit_price), 2)::DOUBLE AS max_unit_price,
    count(*) AS transaction_line_count,
    count(*) FILTER (transaction_status = 'Completed') AS completed_line_count
FROM cleaned_lines JOIN usual USING (stock_code)
GROUP BY stock_code, usual.description
