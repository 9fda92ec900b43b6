-- uses: cleaned_lines, issue_log
SELECT count(*) AS total_transaction_lines,
    count(*) FILTER (is_missing_customer_id) AS missing_customer_id_rows,
    (100000 * missing_customer_id_rows // nullif(count(*), 0) + 5) // 10 / 100
        AS missing_customer_id_rate_percent,
    count(*) FILTER (is_duplicate_row) AS duplicate_rows,
    (100000 * duplicate_rows // nullif(count(*), 0) + 5) // 10 / 100 AS duplicate_row_rate_percent,
    count(*) FILTER (is_zero_or_negative_unit_price) AS zero_or_negative_unit_price_rows,
    count(*) FILTER (is_missing_description) AS missing_description_rows,
    count(*) FILTER (transaction_status = 'Data Issue') AS data_issue_rows,
    (SELECT count(*) FROM issue_log) AS data_quality_issue_records
FROM cleaned_lines
