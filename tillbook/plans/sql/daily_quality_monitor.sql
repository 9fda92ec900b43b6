-- uses: line_flags
WITH days AS (
    SELECT received_at::DATE AS received_date, issue_type,
        count(*) AS line_count, count(*) FILTER (raised) AS issue_count
    FROM line_flags GROUP BY 1, 2
), compared AS (
    SELECT days.*,
        coalesce(sum(earlier.line_count), 0)::BIGINT AS baseline_lines,
        coalesce(sum(earlier.issue_count), 0)::BIGINT AS baseline_issues
    FROM days LEFT JOIN days AS earlier ON earlier.issue_type = days.issue_type
        AND days.received_date - earlier.received_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *,
    (100000 * issue_count // nullif(line_count, 0) + 5) // 10 / 100 AS issue_rate_percent,
    (100000 * baseline_issues // nullif(baseline_lines, 0) + 5) // 10 / 100
        AS baseline_rate_percent,
    baseline_lines > 0 AND issue_count >= 5
        AND issue_count * baseline_lines > 2 * baseline_issues * line_count AS is_alert
FROM compared
