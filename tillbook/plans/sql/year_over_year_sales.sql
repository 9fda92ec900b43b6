-- uses: cleaned_lines
WITH totals AS (
    SELECT date_trunc('month', invoice_date) AS month, stock_code, sum(quantity) AS units,
        (round(sum(completed_sales_amount), 2) * 100)::HUGEINT AS cents
    FROM (
        SELECT transaction_status, stock_code, invoice_date, quantity, completed_sales_amount
        FROM cleaned_lines
        UNION ALL
        SELECT transaction_status, stock_code, invoice_date, quantity, completed_sales_amount
        FROM archive_transactions
    )
    WHERE transaction_status = 'Completed' AND quantity > 0
        AND invoice_date IS NOT NULL AND completed_sales_amount IS NOT NULL
    GROUP BY 1, 2
), earlier AS (
    SELECT * REPLACE (month + INTERVAL 1 YEAR AS month) FROM totals
), pairs AS (
    SELECT coalesce(totals.month, earlier.month) AS month,
        coalesce(totals.stock_code, earlier.stock_code) AS stock_code,
        coalesce(earlier.units, 0) AS prior_units, coalesce(totals.units, 0) AS units,
        coalesce(earlier.cents, 0) AS prior_cents, coalesce(totals.cents, 0) AS cents,
        10 * earlier.cents * ((totals.units - earlier.units) * 1000)::HUGEINT
            // (earlier.units * 1000)::HUGEINT AS mills,
        (mills + 5 * sign(mills)) // 10 AS volume
    FROM totals FULL JOIN earlier
        ON totals.month = earlier.month AND totals.stock_code IS NOT DISTINCT FROM earlier.stock_code
)
SELECT strftime(month, '%Y-%m') AS invoice_year_month, stock_code,
    prior_units::DOUBLE AS prior_units, units::DOUBLE AS units,
    prior_cents / 100 AS prior_sales, cents / 100 AS sales,
    coalesce(volume, 0) / 100 AS volume_effect,
    coalesce(cents - prior_cents - volume, 0) / 100 AS price_effect,
    if(volume IS NULL, cents - prior_cents, 0) / 100 AS range_effect
FROM pairs
WHERE month IN (SELECT month FROM totals INTERSECT SELECT month FROM earlier)
