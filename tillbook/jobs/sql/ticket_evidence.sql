-- uses: ticket_revenue_reconciliation, ticket_customer_id_impact, ticket_duplicate_impact
-- uses: ticket_cancellation_impact, ticket_pricing_impact, ticket_recommendations
WITH figures AS (
    SELECT 'ticket_revenue_reconciliation' AS investigation, *
    FROM (SELECT ticket_id, investigation_result, COLUMNS('_amount$|net_sales')::DOUBLE
        FROM ticket_revenue_reconciliation)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_amount$|net_sales')))
    UNION ALL BY NAME
    SELECT 'ticket_customer_id_impact' AS investigation, *
    FROM (SELECT ticket_id, COLUMNS('^missing|_lines$|_amount$')::DOUBLE
        FROM ticket_customer_id_impact)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (ticket_id))))
    UNION ALL BY NAME
    SELECT 'ticket_duplicate_impact' AS investigation, *
    FROM (SELECT ticket_id, COLUMNS('_count$|_amount$')::DOUBLE FROM ticket_duplicate_impact)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (ticket_id))))
    UNION ALL BY NAME
    SELECT 'ticket_cancellation_impact' AS investigation, *
    FROM (SELECT ticket_id, COLUMNS('_count$|_amount$')::DOUBLE FROM ticket_cancellation_impact)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (ticket_id))))
    UNION ALL BY NAME
    SELECT 'ticket_pricing_impact' AS investigation, *
    FROM (SELECT ticket_id, COLUMNS('_count$|_revenue$')::DOUBLE FROM ticket_pricing_impact)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (ticket_id))))
)
SELECT ticket_id, linked_metric, investigation, metric, value, investigation_result,
    recommended_action
FROM ticket_recommendations LEFT JOIN figures USING (ticket_id)
