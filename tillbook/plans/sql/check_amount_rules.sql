WITH tests(raw_row_id, rule, column_name, expected, actual) AS (
    SELECT raw_row_id, 'line_revenue', 'line_revenue',
        (quantity::DECIMAL(20, 3) * unit_price)::DECIMAL(29, 7), line_revenue
    FROM archive_transactions
    UNION ALL
    SELECT raw_row_id, 'completed_amount', 'completed_sales_amount',
        if(transaction_status = 'Completed', line_revenue, 0), completed_sales_amount
    FROM archive_transactions
    UNION ALL
    SELECT raw_row_id, 'cancelled_amount', 'cancelled_amount',
        if(transaction_status = 'Cancelled/Return', abs(line_revenue), 0), cancelled_amount
    FROM archive_transactions
    UNION ALL
    SELECT raw_row_id, 'non_negative', 'completed_sales_amount', 0, completed_sales_amount
    FROM archive_transactions
    UNION ALL
    SELECT raw_row_id, 'non_negative', 'cancelled_amount', 0, cancelled_amount
    FROM archive_transactions
)
SELECT * FROM tests WHERE if(rule = 'non_negative', actual < 0, abs(actual - expected) > 0.01)
