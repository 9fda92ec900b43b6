"""Apply late-arriving corrections to raw lines and restate published reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.columns import to_aliased_columns
from tillbook.functions.money import (
    cast_decimals_to_double,
    cents,
    difference,
    zero_if_null,
)
from tillbook.functions.periods import in_months
from tillbook.operators.joins import union_all
from tillbook.operators.metrics import compare_metrics, unpivot_metrics
from tillbook.plans.cleaning import clean_lines
from tillbook.plans.kpis import monthly_kpis
from tillbook.sources.tables import read_tables

MONTH = "invoice_year_month"


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each line, breaking ties by highest ``correction_id``."""
    change_fields = ", ".join(
        ("corrected_at", "correction_id", "is_void", *schemas.RAW_COLUMNS)
    )
    latest = corrections.groupBy("src_pos").agg(
        *to_aliased_columns(change=f"max(struct({change_fields}))")
    )
    return latest.select("src_pos", "change.*")


def _get_upsert_rows(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT is_void").select(*schemas.RAW_LINES, "correction_id")


def apply_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``get_latest_changes`` into the raw lines, recording each applied ``correction_id``."""
    unchanged = raw.select(*schemas.RAW_LINES).join(changes, "src_pos", "anti")
    return union_all(unchanged, _get_upsert_rows(changes))


def count_change_types(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Count inserts, updates, deletes, and voids that match no existing line."""
    existing_keys = raw.selectExpr("src_pos", "true AS existed")
    return changes.join(existing_keys, "src_pos", "left").agg(
        *to_aliased_columns(
            added="count_if(NOT is_void AND existed IS NULL)",
            replaced="count_if(NOT is_void AND existed)",
            withdrawn="count_if(is_void AND existed)",
            void_without_line="count_if(is_void AND existed IS NULL)",
        )
    )


def compute_status_transitions(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute line counts and sales deltas per status transition for ``get_latest_changes``.

    ``status_before`` is null for an inserted line, and ``status_after`` for a deleted one. Only
    the changed lines are cleaned.
    """

    def build_snapshot(lines: DataFrame, suffix: str) -> DataFrame:
        return clean_lines(lines).selectExpr(
            "src_pos",
            f"transaction_status AS status_{suffix}",
            f"completed_sales_amount AS sales_{suffix}",
            f"cancelled_amount AS cancelled_{suffix}",
        )

    def delta_expr(amount: str) -> str:
        return difference(
            zero_if_null(f"sum({amount}_after)"), zero_if_null(f"sum({amount}_before)")
        )

    before = build_snapshot(raw.join(changes, "src_pos", "semi"), "before")
    transitions = before.join(
        build_snapshot(_get_upsert_rows(changes), "after"), "src_pos", "full"
    )
    return transitions.groupBy("status_before", "status_after").agg(
        *to_aliased_columns(
            line_count="count(*)",
            sales_change=cents(delta_expr("sales")),
            cancelled_change=cents(delta_expr("cancelled")),
            net_sales_change=cents(
                difference(delta_expr("sales"), delta_expr("cancelled"))
            ),
        )
    )


def monthly_lines(raw: DataFrame) -> DataFrame:
    """Clean raw lines and select only ``src_pos`` and the columns needed for monthly KPIs."""
    amount_columns = ("completed_sales_amount", "cancelled_amount")
    return clean_lines(raw).select(
        "src_pos", MONTH, "invoice_no", "transaction_status", *amount_columns
    )


def restate_months(
    report: DataFrame, lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Update a report built from ``monthly_lines``, recomputing only the affected months.

    A date change can affect two months, and a month left with no lines is dropped. If the lines
    are partitioned by month, other months are scanned only to look up the changed positions.
    """
    upserts = monthly_lines(_get_upsert_rows(changes))
    affected_months = (
        union_all(lines.join(changes, "src_pos", "semi"), upserts)
        .select(MONTH)
        .distinct()
    )
    is_affected = in_months([month for (month,) in affected_months.collect()])
    corrected = union_all(
        lines.filter(is_affected).join(changes, "src_pos", "anti"), upserts
    )
    return union_all(
        report.filter(f"NOT {is_affected}"), monthly_kpis(corrected).to(report.schema)
    )


def compare_monthly_reports(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Compare every metric in either monthly report, marking changed values as ``FAIL``."""
    return compare_metrics(
        unpivot_metrics(published, MONTH),
        unpivot_metrics(restated, MONTH),
        keys=(MONTH, "metric"),
        absent_is_null=True,
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the corrections merge and report its impact on statuses and sales."""
    raw, corrections = read_tables(spark, data_dir, "invoice_lines", "line_corrections")
    return cast_decimals_to_double(
        compute_status_transitions(raw, get_latest_changes(corrections))
    )
