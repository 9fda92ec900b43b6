-- uses: check_status_domain, check_row_id, check_amount_rules, check_flag_consistency
-- uses: check_master_keys, reconcile_cleaning_summary, reconcile_executive_kpis
WITH violations(rule, found) AS (
    SELECT unnest(['present:transactions', 'present:products', 'present:customers',
        'present:data_quality_issues', 'present:cleaning_summary', 'present:executive_kpi_summary',
        'schema', 'status_domain', 'row_id', 'line_revenue', 'completed_amount',
        'cancelled_amount', 'non_negative', 'customer_flag', 'description_flag', 'product_keys',
        'customer_keys']), 0
    UNION ALL SELECT 'status_domain', 1 FROM check_status_domain
    UNION ALL SELECT 'row_id', surplus_rows + if(raw_row_id IS NULL, row_count, 0) FROM check_row_id
    UNION ALL SELECT rule, 1 FROM check_amount_rules
    UNION ALL SELECT rule, 1 FROM check_flag_consistency
    UNION ALL SELECT rtrim(table_name, 's') || '_keys', surplus_rows FROM check_master_keys
)
SELECT rule AS validation_name,
    if(sum(found) = 0, 'PASS', 'FAIL') AS status,
    if(rule = 'description_flag' OR rule LIKE '%keys', 'major', 'critical') AS severity,
    0::DOUBLE AS expected,
    sum(found)::DOUBLE AS actual
FROM violations GROUP BY rule
UNION ALL
SELECT 'summary:' || metric, status, 'major', expected, actual FROM reconcile_cleaning_summary
UNION ALL
SELECT 'kpi:' || metric, status, 'major', expected, actual FROM reconcile_executive_kpis
