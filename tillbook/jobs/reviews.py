"""Analyst review jobs for raw input, delivered tables, KPIs and charts."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.money import cast_decimals_to_double
from tillbook.jobs.reports import build_reports
from tillbook.jobs.running import export_all, resolve_output_folder, write_concurrently
from tillbook.operators.metrics import unpivot_metrics
from tillbook.operators.portions import tune_scan_partitions
from tillbook.operators.ranking import order_by_metric
from tillbook.plans import insights
from tillbook.plans.cleaning import CALENDAR_COLUMNS, read_report_lines
from tillbook.plans.tickets import KPI_REPORTS
from tillbook.sources.exchange import export_csv
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import find_warehouse, read_table, read_tables

_SALES_REPORTS = (
    "monthly_kpi_summary",
    "top_countries_by_sales",
    "top_products_by_sales",
    "customer_id_coverage",
)


def _limit_line_scan_size(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[None]:
    """Limit scan partition size for raw or cleaned lines, as distinct counts buffer task input."""
    if warehouse := find_warehouse(spark, data_dir):
        return tune_scan_partitions(warehouse.table("transactions"))
    return tune_scan_partitions(read_table(spark, data_dir, "invoice_lines"))


def _read_reports(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Build the named reports from published transactions, or from raw lines cleaned once."""
    lines = read_report_lines(spark, data_dir, flagged=True)
    if not find_warehouse(spark, data_dir):
        unused_columns = (
            "invoice_date",
            "unit_price",
            *(CALENDAR_COLUMNS.keys() - {"invoice_year_month"}),
        )
        lines = materialize(lines.drop(*unused_columns))
    return build_reports(lines, names)


def inspect_raw_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the eight raw columns before cleaning, and export a preview of the first lines."""
    raw_df = read_table(spark, data_dir, "invoice_lines")
    outputs = {
        "raw_profile": insights.profile_columns(raw_df, schemas.RAW_COLUMNS),
        "raw_preview": raw_df.select(*schemas.RAW_LINES).orderBy("src_pos").limit(5),
    }
    return export_all(outputs, resolve_output_folder(spark, output))["raw_profile"]


def cleaned_data_review_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Review the archived tables: sizes, statuses, issues, revenue, customers and duplicates."""
    table_names = ("archive_transactions", "archive_issues")
    tables = read_tables(spark, data_dir, *table_names)
    outputs = {
        "cleaned_data_review": insights.review_cleaned_data(*tables),
        "reviewed_inputs": insights.profile_tables(dict(zip(table_names, tables))),
    }
    return export_all(outputs, resolve_output_folder(spark, output))[
        "cleaned_data_review"
    ]


def kpi_review_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the headline KPI findings, plus overall and top-month KPIs as metric-value pairs."""
    with _limit_line_scan_size(spark, data_dir):
        lazy_reports = _read_reports(spark, data_dir, *KPI_REPORTS, *_SALES_REPORTS)
        reports = write_concurrently(
            lazy_reports, lambda _, report: materialize(report)
        )
    month_column = "invoice_year_month"
    top_month_df = order_by_metric(
        reports["monthly_kpi_summary"], "completed_sales_amount", month_column
    ).limit(1)
    outputs = {
        "kpi_findings": insights.build_headline_findings(reports),
        "executive_kpi_figures": unpivot_metrics(reports["executive_kpi_summary"]),
        "data_quality_kpi_figures": unpivot_metrics(
            reports["data_quality_kpi_summary"]
        ),
        "top_month_figures": unpivot_metrics(top_month_df, month_column),
    }
    return cast_decimals_to_double(
        export_all(outputs, resolve_output_folder(spark, output))["kpi_findings"]
    )


def dashboard_series_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the data behind the six dashboard charts as ordered, labelled series."""
    with _limit_line_scan_size(spark, data_dir):
        reports = _read_reports(
            spark, data_dir, *_SALES_REPORTS, "data_quality_issue_summary"
        )
        series = insights.build_chart_series(reports)
        return cast_decimals_to_double(
            export_csv(series, resolve_output_folder(spark, output), "dashboard_series")
        )
