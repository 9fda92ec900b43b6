-- uses: cleaned_lines
SELECT invoice_year_month,
    round(coalesce(sum(line_revenue), 0), 2)::DOUBLE AS raw_line_revenue,
    round(coalesce(sum(line_revenue) FILTER (transaction_status = 'Data Issue'), 0), 2)::DOUBLE
        AS data_issue_revenue,
    round(coalesce(2 * sum(line_revenue)
        FILTER (transaction_status = 'Cancelled/Return' AND line_revenue > 0), 0), 2)::DOUBLE
        AS cancellation_sign_effect,
    round(coalesce(sum(completed_sales_amount), 0), 2)::DOUBLE AS completed_sales_amount,
    round(coalesce(sum(cancelled_amount), 0), 2)::DOUBLE AS cancelled_amount,
    round(coalesce(sum(completed_sales_amount), 0) - coalesce(sum(cancelled_amount), 0), 2)::DOUBLE
        AS net_sales_after_cancellations
FROM cleaned_lines GROUP BY 1
