"""Support jobs that export the ticket log with current metrics, and the investigation findings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.errors import InputError
from tillbook.functions.columns import derive, to_sql_literals
from tillbook.functions.measures import pre_aggregate, summarize
from tillbook.jobs.reports import EVIDENCE_REPORTS, publish_reports
from tillbook.jobs.running import Frames, export_all, resolve_output_folder
from tillbook.operators.joins import union_all
from tillbook.operators.metrics import unpivot_metrics
from tillbook.operators.portions import tune_scan_partitions
from tillbook.plans import kpis, tickets
from tillbook.plans.cleaning import clean_transactions, tally_lines
from tillbook.plans.quality import duplicate_totals
from tillbook.plans.sales import customer_coverage
from tillbook.sources.exchange import export_csv
from tillbook.sources.scratch import materialize, create_scratch_folder
from tillbook.sources.tables import read_tables, spread
from tillbook.sources.warehouse import open_warehouse

INPUTS = ("support_tickets", "ticket_playbook", "invoice_lines")


def export_support_summary(
    ticket_log: DataFrame, playbook: DataFrame, reports: Frames, output: str
) -> DataFrame:
    """Export ticket summaries by priority and category, and export and return the findings."""
    outputs = {
        "ticket_priority_summary": tickets.tickets_by_priority(ticket_log),
        "ticket_category_summary": tickets.tickets_by_category(ticket_log),
        "support_investigation_findings": tickets.build_findings(
            ticket_log, playbook, reports
        ),
    }
    return export_all(outputs, output)["support_investigation_findings"]


def create_tickets_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ticket log with its expected and observed values populated from current KPIs."""
    ticket_log, playbook, raw_df = read_tables(spark, data_dir, *INPUTS)
    measures = {**kpis.QUALITY_MEASURES, **kpis.EXECUTIVE_MEASURES}
    with tune_scan_partitions(raw_df):
        metrics_df = materialize(summarize(tally_lines(spread(raw_df)), **measures))
    reports = {
        "executive_kpi_summary": metrics_df.select(*kpis.EXECUTIVE_MEASURES),
        "data_quality_kpi_summary": metrics_df.select(*kpis.QUALITY_MEASURES),
    }
    populated_df = tickets.fill_tickets(ticket_log, playbook, reports)
    return export_csv(
        populated_df, resolve_output_folder(spark, output), "support_tickets"
    )


def support_summary_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ticket summaries and findings with the evidence for each investigated ticket."""
    ticket_log, playbook, raw_df = read_tables(spark, data_dir, *INPUTS)
    with tune_scan_partitions(raw_df):
        lines = tally_lines(spread(raw_df))
        totals = materialize(
            pre_aggregate(lines, "is_missing_customer_id", "is_duplicate_row")
        )
    reports = {
        "executive_kpi_summary": kpis.executive_kpis(
            totals, *tickets.NET_SALES_METRICS
        ),
        "data_quality_kpi_summary": kpis.quality_kpis(
            totals, *tickets.MISSING_CUSTOMER_METRICS
        ),
        "customer_id_coverage": customer_coverage(totals),
        "duplicate_row_summary": duplicate_totals(totals),
    }
    return export_support_summary(
        ticket_log, playbook, reports, resolve_output_folder(spark, output)
    )


def _build_evidence(name: str, answer: DataFrame) -> DataFrame:
    result_expr = (
        "investigation_result"
        if "investigation_result" in answer.columns
        else "string(NULL)"
    )
    labelled_df = derive(
        answer, investigation=to_sql_literals(name), investigation_result=result_expr
    )
    return unpivot_metrics(
        labelled_df,
        "ticket_id",
        "investigation",
        "investigation_result",
        value_type="double",
    )


def investigate_tickets_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    published: str | None = None,
    investigations: Sequence[str] = tuple(tickets.INVESTIGATIONS),
) -> DataFrame:
    """Export investigation results and ticket reports, and return each ticket's evidence and action.

    Evidence is read only from the reports at the ``published`` location, not from invoice lines.
    If it is omitted, the reports are first built in scratch space from raw lines in ``data_dir``.
    A ticket with no matching investigation is returned as one row with null evidence.
    """
    if unknown := [
        name for name in investigations if name not in tickets.INVESTIGATIONS
    ]:
        raise InputError(f"Unknown investigations: {', '.join(unknown)}")
    ticket_log, playbook = read_tables(
        spark, data_dir, "support_tickets", "ticket_playbook"
    )
    ticket_log = ticket_log.select(*schemas.SUPPORT_TICKETS)
    warehouse = open_warehouse(spark, published or create_scratch_folder(spark))
    if not published:
        warehouse.publish("transactions", clean_transactions(spark, data_dir))
        publish_reports(warehouse, EVIDENCE_REPORTS)
    selected = {name: tickets.INVESTIGATIONS[name] for name in investigations}
    reports = warehouse.tables(
        *(name for investigation in selected.values() for name in investigation.reports)
    )
    results = {
        name: investigation.answer(ticket_log, reports)
        for name, investigation in selected.items()
    }
    actions = tickets.recommend_actions(ticket_log, playbook)
    ticket_reports = {
        "support_ticket_summary": tickets.tickets_by_category_and_priority(ticket_log),
        "high_priority_tickets": tickets.get_high_priority_tickets(ticket_log),
        "ticket_recommendations": actions,
    }
    export_all(results | ticket_reports, resolve_output_folder(spark, output))
    evidence = union_all(*map(_build_evidence, results, results.values()))
    return actions.join(evidence, "ticket_id", "left").select(
        *("ticket_id", "linked_metric", "investigation", "metric", "value"),
        *("investigation_result", "recommended_action"),
    )
