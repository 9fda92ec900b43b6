-- uses: executive_kpi_summary, data_quality_kpi_summary, customer_id_coverage
-- uses: duplicate_row_summary, transaction_status_summary, unit_price_issue_summary
SELECT 'executive_kpi_summary' AS report_name, *
FROM (SELECT 'all' AS segment, COLUMNS(*)::DOUBLE FROM executive_kpi_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (segment))))
UNION ALL
SELECT 'data_quality_kpi_summary' AS report_name, *
FROM (SELECT 'all' AS segment, COLUMNS(*)::DOUBLE FROM data_quality_kpi_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (segment))))
UNION ALL
SELECT 'customer_id_coverage' AS report_name, *
FROM (SELECT customer_id_status::VARCHAR AS segment,
    COLUMNS(* EXCLUDE (customer_id_status))::DOUBLE FROM customer_id_coverage)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (segment))))
UNION ALL
SELECT 'duplicate_row_summary' AS report_name, *
FROM (SELECT is_duplicate_row::VARCHAR AS segment,
    COLUMNS(* EXCLUDE (is_duplicate_row))::DOUBLE FROM duplicate_row_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (segment))))
UNION ALL
SELECT 'transaction_status_summary' AS report_name, *
FROM (SELECT transaction_status::VARCHAR AS segment,
    COLUMNS(* EXCLUDE (transaction_status))::DOUBLE FROM transaction_status_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (segment))))
UNION ALL
SELECT 'unit_price_issue_summary' AS report_name, *
FROM (SELECT is_zero_or_negative_unit_price::VARCHAR AS segment,
    COLUMNS(* EXCLUDE (is_zero_or_negative_unit_price))::DOUBLE FROM unit_price_issue_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (segment))))
