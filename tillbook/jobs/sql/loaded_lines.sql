-- uses: cleaned_lines
WITH batched AS (
    SELECT *, strftime(received_at, '%Y-Q') || quarter(received_at) AS loaded_in FROM cleaned_lines
)
SELECT src_pos, transaction_status, invoice_year_month, completed_sales_amount, cancelled_amount,
    is_duplicate_row, loaded_in,
    if(is_duplicate_row, greatest(loaded_in, nth_value(loaded_in, 2) OVER arrivals), NULL)
        AS flagged_in
FROM batched
WINDOW arrivals AS (
    PARTITION BY first_src_pos ORDER BY loaded_in
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
