-- uses: product_master
WITH earlier AS (
    SELECT * FROM (SELECT DISTINCT * FROM archive_products WHERE stock_code IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY stock_code) = 1
)
SELECT later.* REPLACE (
        coalesce(earlier.product_category, later.product_category) AS product_category),
    'updated' AS change_type,
    nullif(earlier.product_description, later.product_description) AS previous_description
FROM product_master AS later JOIN earlier USING (stock_code)
UNION ALL SELECT *, 'inserted', NULL FROM product_master ANTI JOIN earlier USING (stock_code)
UNION ALL SELECT *, 'kept', NULL FROM earlier ANTI JOIN product_master USING (stock_code)
