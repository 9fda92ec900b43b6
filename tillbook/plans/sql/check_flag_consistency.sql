WITH tests(raw_row_id, rule, stored_flag, expected) AS (
    SELECT raw_row_id, 'customer_flag', is_missing_customer_id,
        customer_id IS NOT DISTINCT FROM 'UNKNOWN'
    FROM archive_transactions
    UNION ALL
    SELECT raw_row_id, 'description_flag', is_missing_description,
        description IS NOT DISTINCT FROM 'UNKNOWN_DESCRIPTION'
    FROM archive_transactions
)
SELECT *, coalesce(stored_flag IN ('True', 'true', '1'), false) AS actual
FROM tests WHERE actual != expected
