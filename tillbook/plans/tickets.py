"""Workload summaries and metric investigations for support tickets about reports.

Each ticket identifies its disputed metric in ``linked_metric``. The playbook holds the support
desk's text templates and recommended action per metric.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook import labels, schemas
from tillbook.errors import InputError
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import IS_CANCELLED, pre_aggregate
from tillbook.functions.money import cast_decimals_to_double, cents
from tillbook.functions.templates import fill_template
from tillbook.operators.joins import attach_scalar_columns, union_all
from tillbook.operators.ranking import order_by_metric
from tillbook.plans.cleaning import read_flagged_report, read_report_lines
from tillbook.plans.kpis import executive_kpis, quality_kpis
from tillbook.plans.quality import duplicate_totals, price_issue_totals
from tillbook.plans.sales import customer_coverage, status_totals
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import find_warehouse, read_table, read_tables

IS_HIGH_PRIORITY = "priority = 'High'"

# Fixed result messages and the default action; the support desk filters on these exact strings.
NET_SALES_MATCH = "Net sales matches completed sales minus cancelled amount"
NET_SALES_MISMATCH = "Net sales mismatch requires investigation"
MANUAL_REVIEW = "Review ticket manually."

KPI_REPORTS = ("executive_kpi_summary", "data_quality_kpi_summary")
FINDING_REPORTS = (*KPI_REPORTS, "customer_id_coverage", "duplicate_row_summary")

_ACTION = f"coalesce(recommended_action, {to_sql_literals(MANUAL_REVIEW)})"
_HEADER_COLUMNS = ("ticket_id", "category", "affected_report", "issue_summary")
NET_SALES_METRICS = (
    "total_completed_sales_amount",
    "total_cancelled_amount",
    "net_sales_after_cancellations",
)
MISSING_CUSTOMER_METRICS = (
    "missing_customer_id_rows",
    "missing_customer_id_rate_percent",
)


def tickets_by_category_and_priority(tickets: DataFrame) -> DataFrame:
    """Count tickets by category and priority as entered, including nulls."""
    counts = tickets.groupBy("category", "priority").agg(
        *to_aliased_columns(ticket_count="count(*)")
    )
    return counts.orderBy(desc("ticket_count"), "priority", "category")


def _summarize_tickets(
    tickets: DataFrame, group_key: str, **extra_counts: str
) -> DataFrame:
    report_count = "count(DISTINCT affected_report)"
    grouped = tickets.filter(f"{group_key} IS NOT NULL").groupBy(group_key)
    return grouped.agg(
        *to_aliased_columns(
            ticket_count="count(*)", **extra_counts, affected_reports=report_count
        )
    )


def tickets_by_priority(tickets: DataFrame) -> DataFrame:
    """Count tickets and distinct affected reports per non-null priority."""
    return order_by_metric(
        _summarize_tickets(tickets, "priority"), "ticket_count", "priority"
    )


def tickets_by_category(tickets: DataFrame) -> DataFrame:
    """Count tickets, high-priority tickets and distinct affected reports per non-null category."""
    report = _summarize_tickets(
        tickets, "category", high_priority_count=f"count_if({IS_HIGH_PRIORITY})"
    )
    return report.orderBy(desc("ticket_count"), desc("high_priority_count"), "category")


def get_high_priority_tickets(tickets: DataFrame) -> DataFrame:
    """Return high-priority tickets ordered by ID."""
    detail_columns = (
        "affected_report",
        "issue_summary",
        "linked_metric",
        "current_status",
    )
    high_priority = tickets.filter(IS_HIGH_PRIORITY)
    return high_priority.select(
        "ticket_id", "category", "priority", *detail_columns
    ).orderBy("ticket_id")


def recommend_actions(tickets: DataFrame, playbook: DataFrame) -> DataFrame:
    """Return tickets ordered by ID with their playbook action, defaulting to manual review."""
    ticket_columns = (
        "ticket_id",
        "category",
        "priority",
        "affected_report",
        "linked_metric",
    )
    with_actions = tickets.join(playbook, "linked_metric", "left")
    return with_actions.select(
        *ticket_columns, *to_aliased_columns(recommended_action=_ACTION)
    ).orderBy("ticket_id")


def _filter_by_metric(tickets: DataFrame, metric: str) -> DataFrame:
    return tickets.filter(f"linked_metric = {to_sql_literals(metric)}")


def investigate_net_sales(tickets: DataFrame, executive: DataFrame) -> DataFrame:
    """Return net sales tickets with net sales recomputed from the two published totals.

    The check has no tolerance, because a reader who subtracts the totals notices even one cent.
    """
    sales, cancelled, net_sales = map(cents, NET_SALES_METRICS)
    result_labels = to_sql_literals(NET_SALES_MATCH, NET_SALES_MISMATCH)
    evidence = derive(
        executive.select(*NET_SALES_METRICS),
        recalculated_net_sales=f"{sales} - {cancelled}",
        investigation_result=f"if({sales} - {cancelled} = {net_sales}, {result_labels})",
    )
    return attach_scalar_columns(
        _filter_by_metric(tickets, "net_sales_after_cancellations"), evidence
    )


def investigate_missing_customers(
    tickets: DataFrame, quality: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Return missing-customer tickets with that segment's totals, which are null if it is empty."""
    segment = coverage.filter(
        f"customer_id_status = {to_sql_literals(labels.MISSING_CUSTOMER_ID)}"
    )
    matching_tickets = _filter_by_metric(tickets, "missing_customer_id_rate_percent")
    return attach_scalar_columns(
        attach_scalar_columns(
            matching_tickets, quality.select(*MISSING_CUSTOMER_METRICS)
        ),
        segment,
    )


def investigate_duplicates(tickets: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return duplicate-rate tickets with totals for flagged lines; empty if no line is flagged."""
    segment = duplicates.filter("is_duplicate_row")
    return attach_scalar_columns(
        _filter_by_metric(tickets, "duplicate_row_rate_percent"), segment, "inner"
    )


def investigate_cancellations(tickets: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return cancellation tickets with totals for cancelled lines; empty if no line is cancelled."""
    segment = statuses.filter(IS_CANCELLED)
    return attach_scalar_columns(
        _filter_by_metric(tickets, "total_cancelled_amount"), segment, "inner"
    )


def investigate_prices(tickets: DataFrame, prices: DataFrame) -> DataFrame:
    """Return pricing tickets with totals for lines priced at or below zero; empty if none exist."""
    segment = prices.filter("is_zero_or_negative_unit_price")
    return attach_scalar_columns(
        _filter_by_metric(tickets, "zero_or_negative_unit_price_rows"), segment, "inner"
    )


class Investigation(NamedTuple):
    """The function that attaches evidence to one metric's tickets, and the reports it requires."""

    attach: Callable[..., DataFrame]
    reports: tuple[str, ...]

    def answer(self, tickets: DataFrame, reports: Mapping[str, DataFrame]) -> DataFrame:
        """Return each matching ticket's identifying columns, followed by the evidence columns."""
        investigated = self.attach(
            tickets, *_get_required_reports(reports, self.reports)
        )
        return cast_decimals_to_double(
            investigated.drop(*set(tickets.columns).difference(_HEADER_COLUMNS))
        )


INVESTIGATIONS = {
    "ticket_revenue_reconciliation": Investigation(
        investigate_net_sales, ("executive_kpi_summary",)
    ),
    "ticket_customer_id_impact": Investigation(
        investigate_missing_customers,
        ("data_quality_kpi_summary", "customer_id_coverage"),
    ),
    "ticket_duplicate_impact": Investigation(
        investigate_duplicates, ("duplicate_row_summary",)
    ),
    "ticket_cancellation_impact": Investigation(
        investigate_cancellations, ("transaction_status_summary",)
    ),
    "ticket_pricing_impact": Investigation(
        investigate_prices, ("unit_price_issue_summary",)
    ),
}


def _get_required_reports(
    reports: Mapping[str, DataFrame], names: tuple[str, ...]
) -> list[DataFrame]:
    missing = [name for name in names if name not in reports]
    if missing:
        raise InputError(f"Missing reports: {', '.join(missing)}")
    return [reports[name] for name in names]


def fill_tickets(
    tickets: DataFrame, playbook: DataFrame, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ticket log with expected and observed values rendered from the current KPIs.

    Templates are rendered once per playbook row. Tickets without a template keep their values.
    """
    executive, quality = _get_required_reports(reports, KPI_REPORTS)
    kpis = attach_scalar_columns(executive, quality.drop(*executive.columns))
    rendered_templates = attach_scalar_columns(playbook, kpis).select(
        "linked_metric",
        *to_aliased_columns(
            expected_text=fill_template("expected_template", kpis.schema),
            observed_text=fill_template("observed_template", kpis.schema),
        ),
    )
    return derive(
        tickets.join(rendered_templates, "linked_metric", "left"),
        expected_value="coalesce(expected_text, expected_value)",
        observed_value="coalesce(observed_text, observed_value)",
    ).select(*schemas.SUPPORT_TICKETS)


def build_findings(
    tickets: DataFrame, playbook: DataFrame, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Build a result, evidence text and action per ticket on net sales, customer IDs or duplicates."""
    executive, quality, coverage, duplicates = _get_required_reports(
        reports, FINDING_REPORTS
    )

    def format_findings(
        investigated: DataFrame, issue_type: str, result: str, key_metric: str
    ):
        return investigated.join(playbook, "linked_metric", "left").select(
            "ticket_id",
            *to_aliased_columns(
                issue_type=to_sql_literals(issue_type),
                investigation_result=result,
                key_metric=key_metric,
                evidence=fill_template("evidence_template", investigated.schema),
                recommended_action=_ACTION,
            ),
            *("priority", "affected_report", "current_status", "business_impact"),
        )

    return union_all(
        format_findings(
            investigate_net_sales(tickets, executive),
            issue_type="Revenue mismatch",
            result="investigation_result",
            key_metric="linked_metric",
        ),
        format_findings(
            investigate_missing_customers(tickets, quality, coverage),
            issue_type="Missing customer IDs",
            result=to_sql_literals(
                "Lines without a customer count in totals but under no customer."
            ),
            key_metric="linked_metric",
        ),
        format_findings(
            investigate_duplicates(tickets, duplicates),
            issue_type="Duplicate row risk",
            result=to_sql_literals(
                "Copies are flagged but kept, so each of them counts in the totals."
            ),
            key_metric=to_sql_literals("duplicate_row_summary"),
        ),
    )


def _read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    if warehouse := find_warehouse(spark, data_dir):
        return warehouse.table("support_tickets")
    return read_table(spark, data_dir, "support_tickets").select(
        *schemas.SUPPORT_TICKETS
    )


def _investigate(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build_reports: Callable[[DataFrame], list[DataFrame]],
    reader: Callable[[SparkSession, str], DataFrame] = read_report_lines,
) -> DataFrame:
    """Run an investigation using published warehouse reports, falling back to ``build_reports``."""
    investigation = INVESTIGATIONS[name]
    warehouse = find_warehouse(spark, data_dir)
    if warehouse and all(report in warehouse for report in investigation.reports):
        reports = warehouse.tables(*investigation.reports)
    else:
        reports = dict(
            zip(investigation.reports, build_reports(reader(spark, data_dir)))
        )
    return investigation.answer(_read_tickets(spark, data_dir), reports)


def support_ticket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support tickets by category and priority."""
    return tickets_by_category_and_priority(_read_tickets(spark, data_dir))


def ticket_priority_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets and distinct affected reports per priority."""
    return tickets_by_priority(_read_tickets(spark, data_dir))


def ticket_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets, high-priority tickets and distinct affected reports per category."""
    return tickets_by_category(_read_tickets(spark, data_dir))


def high_priority_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the high-priority support tickets."""
    return get_high_priority_tickets(_read_tickets(spark, data_dir))


def ticket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an action for each ticket, defaulting to manual review."""
    return recommend_actions(
        *read_tables(spark, data_dir, "support_tickets", "ticket_playbook")
    )


def ticket_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investigate net sales tickets by recomputing net sales from sales and cancellations."""
    return _investigate(
        spark,
        data_dir,
        "ticket_revenue_reconciliation",
        lambda lines: [executive_kpis(lines, *NET_SALES_METRICS)],
    )


def ticket_customer_id_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing-customer tickets with the line count and sales of that segment."""

    def build_reports(lines: DataFrame) -> list[DataFrame]:
        totals = materialize(pre_aggregate(lines, "is_missing_customer_id"))
        return [
            quality_kpis(totals, *MISSING_CUSTOMER_METRICS),
            customer_coverage(totals),
        ]

    return _investigate(spark, data_dir, "ticket_customer_id_impact", build_reports)


def ticket_duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate-rate tickets with the count and sales of duplicate lines."""
    reader = partial(read_flagged_report, report=duplicate_totals)
    return _investigate(
        spark, data_dir, "ticket_duplicate_impact", lambda totals: [totals], reader
    )


def ticket_cancellation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellation tickets with the count and amount of cancelled and returned lines."""
    name = "ticket_cancellation_impact"
    return _investigate(spark, data_dir, name, lambda lines: [status_totals(lines)])


def ticket_pricing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pricing tickets with the count and revenue of lines priced at or below zero."""
    name = "ticket_pricing_impact"
    return _investigate(
        spark, data_dir, name, lambda lines: [price_issue_totals(lines)]
    )
