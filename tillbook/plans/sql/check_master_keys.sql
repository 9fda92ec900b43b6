SELECT table_name, key_value, count(*) AS row_count, count(*) - 1 AS surplus_rows
FROM (
    SELECT 'products' AS table_name, stock_code AS key_value FROM archive_products
    UNION ALL SELECT 'customers', customer_id FROM archive_customers
)
GROUP BY 1, 2 HAVING count(*) > 1
