-- uses: evidence_figures
WITH wording AS (
    SELECT list(['{' || metric || '}', if(
        regexp_matches(metric, '_(lines|rows|count|records)$'),
        format('{:,}', value::BIGINT), format('{:,.2f}', value))]) AS fills
    FROM evidence_figures WHERE segment = 'all' AND value IS NOT NULL
), texts AS (
    SELECT linked_metric, list_reduce(
        fills, lambda text, fill: [replace(text[1], fill[1], fill[2])], [COLUMNS('_template$')])[1]
    FROM (SELECT *, (SELECT fills FROM wording) AS fills FROM ticket_playbook)
)
SELECT support_tickets.* REPLACE (
    coalesce(expected_template, expected_value) AS expected_value,
    coalesce(observed_template, observed_value) AS observed_value)
FROM support_tickets LEFT JOIN texts USING (linked_metric)
