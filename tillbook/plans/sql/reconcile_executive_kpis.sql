-- uses: archive_kpis
SELECT name AS metric, metric_value::DOUBLE AS expected, value::DOUBLE AS actual,
    abs(metric_value - value)::DOUBLE AS difference,
    if(abs(metric_value - value) <= 0.01
        OR (report_name IS NOT NULL AND metric_value IS NULL AND value IS NULL),
        'PASS', 'FAIL') AS status
FROM (SELECT COLUMNS(*)::DECIMAL(32, 2) FROM archive_kpis)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
LEFT JOIN archive_metrics ON archive_metrics.metric = name AND report_name = 'executive_kpi_summary'
