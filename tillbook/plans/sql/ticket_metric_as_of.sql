-- uses: cleaned_lines
WITH days AS (
    SELECT created_date AS day FROM support_tickets WHERE created_date IS NOT NULL
    UNION SELECT DATE 'infinity'
), seen AS (
    SELECT day, cleaned_lines.*, count(*) OVER (PARTITION BY day, first_src_pos) > 1 AS has_copy
    FROM days LEFT JOIN cleaned_lines ON received_at::DATE <= day
), reports AS (
    SELECT day,
        round(sum(completed_sales_amount) - sum(cancelled_amount), 2)::DOUBLE
            AS net_sales_after_cancellations,
        round(sum(cancelled_amount), 2)::DOUBLE AS total_cancelled_amount,
        (100000 * count(*) FILTER (is_missing_customer_id) // nullif(count(src_pos), 0) + 5)
            // 10 / 100 AS missing_customer_id_rate_percent,
        (100000 * count(*) FILTER (has_copy) // nullif(count(src_pos), 0) + 5)
            // 10 / 100 AS duplicate_row_rate_percent,
        (count(*) FILTER (is_zero_or_negative_unit_price))::DOUBLE
            AS zero_or_negative_unit_price_rows,
        coalesce(sum(is_cancelled_invoice::INT + is_negative_quantity::INT + is_zero_quantity::INT
            + is_missing_description::INT + is_missing_customer_id::INT + has_copy::INT
            + is_invalid_invoice_date::INT + is_zero_or_negative_unit_price::INT), 0)::DOUBLE
            AS data_quality_issue_records
    FROM seen GROUP BY day
), figures AS (
    SELECT * FROM reports UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (day))))
)
SELECT ticket_id, created_date, linked_metric, past.value AS value_then, today.value AS value_now
FROM support_tickets
JOIN figures AS today ON today.metric = linked_metric AND today.day = DATE 'infinity'
LEFT JOIN figures AS past ON past.metric = linked_metric AND past.day = created_date
