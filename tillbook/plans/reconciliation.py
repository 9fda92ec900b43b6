"""Reconcile published metrics and derived tables against the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import measures as m
from tillbook.functions.columns import to_aliased_columns, to_sql_literals
from tillbook.functions.measures import summarize
from tillbook.functions.money import (
    TOLERANCE,
    cast_decimals_to_double,
    cents,
    zero_if_null,
)
from tillbook.operators.joins import union_all
from tillbook.operators.metrics import compare_metrics, unpivot_metrics
from tillbook.plans.cleaning import with_boolean_flags
from tillbook.plans.kpis import AUDIT_MEASURES, CLEANING_MEASURES
from tillbook.plans.quality import explode_issues
from tillbook.sources.tables import read_tables

# The issue record count is recomputed from the issue log, not from the transaction flags.
ISSUE_LOG_MEASURES = {"data_quality_issue_records": "count(*)"}
SUMMARY_MEASURES = {
    name: sql
    for name, sql in CLEANING_MEASURES.items()
    if name
    not in ("total_columns_cleaned", "missing_description_rows", *ISSUE_LOG_MEASURES)
}


def normalize_published_metrics(published: DataFrame, report_name: str) -> DataFrame:
    """Normalize a report's metrics to ``(metric, value)`` rows.

    Accepts long format, a single wide row, or a multi-report table with the columns
    ``report_name, metric, metric_value``.
    """
    if "report_name" in published.columns:
        report_metrics = published.filter(
            f"report_name = {to_sql_literals(report_name)}"
        )
        return report_metrics.selectExpr("metric", "metric_value AS value")
    if "metric" in published.columns:
        return published.select("metric", "value")
    return unpivot_metrics(published)


def compare_cleaning_summary(
    published: DataFrame, transactions: DataFrame, issues: DataFrame
) -> DataFrame:
    """Compare 15 published cleaning summary metrics with their recomputed values."""
    recomputed = union_all(
        unpivot_metrics(
            summarize(with_boolean_flags(transactions), **SUMMARY_MEASURES)
        ),
        unpivot_metrics(summarize(issues, **ISSUE_LOG_MEASURES)),
    )
    return compare_metrics(
        normalize_published_metrics(published, "cleaning_summary"), recomputed
    )


def compare_executive_kpis(published: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare the 18 published executive KPIs with their recomputed values."""
    recomputed = unpivot_metrics(
        summarize(with_boolean_flags(transactions), **AUDIT_MEASURES)
    )
    return compare_metrics(
        normalize_published_metrics(published, "executive_kpi_summary"), recomputed
    )


def _compare_totals(
    master: DataFrame,
    transactions: DataFrame,
    key: str,
    metric_exprs: dict[str, tuple[str, str]],
) -> DataFrame:
    """Return keys missing from either table or whose aggregates differ beyond ``TOLERANCE``."""
    sides = ("listed", "actual")
    listed, actual = (
        summarize(
            table,
            key,
            **{f"{side}_{name}": exprs[index] for name, exprs in metric_exprs.items()},
        )
        for index, (side, table) in enumerate(zip(sides, (master, transactions)))
    )
    is_mismatch = " OR ".join(
        f"abs(listed_{name} - actual_{name}) > {TOLERANCE}" for name in metric_exprs
    )
    finding = f"""CASE
        WHEN listed.{key} IS NULL THEN 'not_listed'
        WHEN actual.{key} IS NULL THEN 'no_transactions'
        WHEN {is_mismatch} THEN 'mismatch'
    END"""
    joined = listed.alias("listed").join(actual.alias("actual"), key, "full")
    metric_columns = (f"{side}_{name}" for name in metric_exprs for side in sides)
    return joined.selectExpr(key, f"{finding} AS finding", *metric_columns).filter(
        "finding IS NOT NULL"
    )


def compare_customer_totals(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return known customers missing from either table or with mismatched line counts or amounts."""
    sales = cents(zero_if_null(m.COMPLETED_SALES))
    cancelled = cents(zero_if_null(m.CANCELLED_AMOUNT))
    metric_exprs = {
        "lines": (zero_if_null("sum(transaction_line_count)"), m.LINE_COUNT),
        "sales": (sales, sales),
        "cancelled": (cancelled, cancelled),
    }
    filtered_tables = (
        table.filter(m.HAS_CUSTOMER) for table in (customers, transactions)
    )
    return _compare_totals(*filtered_tables, "customer_id", metric_exprs)


def compare_product_counts(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return stock codes missing from either table or with mismatched line counts."""
    metric_exprs = {
        "lines": (zero_if_null("sum(transaction_line_count)"), m.LINE_COUNT),
        "completed_lines": (
            zero_if_null("sum(completed_line_count)"),
            m.count_lines_where(m.IS_COMPLETED),
        ),
    }
    filtered_tables = (
        table.filter("stock_code IS NOT NULL") for table in (products, transactions)
    )
    return _compare_totals(*filtered_tables, "stock_code", metric_exprs)


def compare_issue_log(transactions: DataFrame, issues: DataFrame) -> DataFrame:
    """Return ``(raw_row_id, issue_type)`` pairs whose flagged and logged counts differ."""
    key = ("raw_row_id", "issue_type")
    entries = union_all(
        explode_issues(with_boolean_flags(transactions)).selectExpr(
            *key, "true AS flagged"
        ),
        issues.selectExpr(*key, "false AS flagged"),
    )
    counts = to_aliased_columns(
        flagged_rows="count_if(flagged)", logged_rows="count_if(NOT flagged)"
    )
    return (
        entries.dropna()
        .groupBy(*key)
        .agg(*counts)
        .filter("flagged_rows != logged_rows")
    )


def reconcile_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archived year's published cleaning summary against its stored rows."""
    table_names = ("archive_metrics", "archive_transactions", "archive_issues")
    return cast_decimals_to_double(
        compare_cleaning_summary(*read_tables(spark, data_dir, *table_names))
    )


def reconcile_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archived year's published executive KPIs against its stored rows."""
    tables = read_tables(spark, data_dir, "archive_metrics", "archive_transactions")
    return cast_decimals_to_double(compare_executive_kpis(*tables))


def reconcile_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived customers whose stored totals do not match their transactions."""
    tables = read_tables(spark, data_dir, "archive_customers", "archive_transactions")
    return cast_decimals_to_double(compare_customer_totals(*tables))


def reconcile_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived products whose stored line counts do not match their transactions."""
    tables = read_tables(spark, data_dir, "archive_products", "archive_transactions")
    return compare_product_counts(*tables)


def reconcile_issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the archived issue log and the archived transaction flags."""
    tables = read_tables(spark, data_dir, "archive_transactions", "archive_issues")
    return compare_issue_log(*tables)
