"""Run the standard reports on the published tables, and export or publish them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook import labels
from tillbook.errors import InputError
from tillbook.functions.columns import derive, to_sql_literals
from tillbook.functions.measures import pre_aggregate
from tillbook.functions.money import cast_decimals_to_double
from tillbook.jobs.running import (
    Frames,
    export_all,
    resolve_output_folder,
    write_concurrently,
)
from tillbook.operators.joins import union_all
from tillbook.operators.metrics import unpivot_metrics
from tillbook.plans import kpis, quality, sales
from tillbook.plans.cleaning import (
    as_reported,
    build_transactions,
    clean_transactions,
    read_report_lines,
)
from tillbook.plans.estimates import estimate_periods, monthly_sketches
from tillbook.plans.insights import profile_tables
from tillbook.plans.masters import build_products
from tillbook.plans.tickets import FINDING_REPORTS, KPI_REPORTS
from tillbook.sources.exchange import export_csv
from tillbook.sources.layout import keep_date_ranges, publish_transactions
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table, read_tables
from tillbook.sources.warehouse import Warehouse, open_warehouse

# Reports that can use totals pre-aggregated by month, country, status and flags.
_REPORTS_FROM_TOTALS = {
    "data_quality_kpi_summary": kpis.quality_kpis,
    "transaction_status_summary": sales.status_totals,
    "monthly_sales_trend": sales.sales_by_month,
    "top_countries_by_sales": sales.best_countries,
    "monthly_cancellations": sales.cancellations_by_month,
    "data_issue_revenue_impact": sales.held_back_revenue,
    "customer_id_coverage": sales.customer_coverage,
    "completed_sales_by_customer_id_status": sales.completed_customer_coverage,
    "cancelled_returns_by_country": sales.cancellations_by_country,
    "data_quality_issue_summary": lambda df: quality.issues_by_type(
        quality.explode_issues(df)
    ),
    "missing_customer_by_country": quality.missing_customers_by_country,
    "duplicate_row_summary": quality.duplicate_totals,
    "unit_price_issue_summary": quality.price_issue_totals,
    "monthly_data_issues": quality.data_issues_by_month,
}

# Reports that need invoice, product or customer granularity.
_REPORTS_FROM_LINES = {
    "executive_kpi_summary": kpis.executive_kpis,
    "monthly_kpi_summary": lambda df: kpis.monthly_kpis(df).orderBy(
        "invoice_year_month"
    ),
    "top_products_by_sales": sales.best_products,
    "top_issue_invoices": lambda df: quality.issues_by_invoice(
        quality.explode_issues(df)
    ),
}

REPORTS = (*_REPORTS_FROM_LINES, *_REPORTS_FROM_TOTALS)
EVIDENCE_REPORTS = (
    *FINDING_REPORTS,
    "transaction_status_summary",
    "unit_price_issue_summary",
)

# Published source tables for each report. Unlisted reports read only the transactions.
_REPORT_SOURCE_TABLES = {
    "top_products_by_sales": ("transactions", "products"),
    "data_quality_kpi_summary": ("transactions", "data_quality_issues"),
    "data_quality_issue_summary": ("data_quality_issues",),
    "top_issue_invoices": ("data_quality_issues",),
}
_ARCHIVE_TABLE_NAMES = {
    "transactions": "archive_transactions",
    "products": "archive_products",
    "data_quality_issues": "archive_issues",
}


def build_reports(
    transactions: DataFrame, names: Sequence[str] = REPORTS
) -> dict[str, DataFrame]:
    """Build the named reports from stored transactions, keeping amounts exact.

    Fourteen of the 18 reports share a small pre-aggregated table, so together they need one scan.
    """
    dimensions = ("invoice_year_month", "country", "transaction_status", "has_sales")
    flags = (issue.flag for issue in labels.ISSUES)
    totals = lines = derive(
        transactions, has_sales="completed_sales_amount IS NOT NULL"
    )
    if len(_REPORTS_FROM_TOTALS.keys() & names) > 1:
        totals = materialize(pre_aggregate(lines, *dimensions, *flags))
    return {
        name: (
            _REPORTS_FROM_TOTALS[name](totals)
            if name in _REPORTS_FROM_TOTALS
            else _REPORTS_FROM_LINES[name](lines)
        )
        for name in names
    }


def build_reports_from_stored_tables(
    tables: Frames, names: Sequence[str] = REPORTS
) -> dict[str, DataFrame]:
    """Build the named reports, reusing stored products and issues instead of recomputing them."""
    reports = {}
    if "transactions" in tables:
        lines = as_reported(tables["transactions"])
        reports = build_reports(lines, names)
        if "products" in tables:
            reports["top_products_by_sales"] = sales.top_products_with_descriptions(
                lines, tables["products"]
            )
    if "data_quality_issues" in tables:
        issue_log = tables["data_quality_issues"]
        reports["data_quality_issue_summary"] = quality.issues_by_type(issue_log)
        reports["top_issue_invoices"] = quality.issues_by_invoice(issue_log)
        if (name := "data_quality_kpi_summary") in reports:
            issue_count = issue_log.selectExpr("count(*)").scalar()
            reports[name] = reports[name].withColumn(
                "data_quality_issue_records", issue_count
            )
    return {name: reports[name] for name in names}


def export_reports(warehouse: Warehouse, output: str) -> DataFrame:
    """Export all 18 reports from one published transactions version and return their sizes."""
    exports = export_all(build_reports(warehouse.table("transactions")), output)
    return profile_tables(exports, label="report_name")


def publish_reports(
    warehouse: Warehouse, names: Sequence[str] = REPORTS
) -> dict[str, DataFrame]:
    """Replace the named report tables. Fails if the transactions are not published."""
    reports = build_reports(warehouse.table("transactions"), names)
    return write_concurrently(
        reports,
        lambda name, report: warehouse.publish(name, cast_decimals_to_double(report)),
    )


def _unpivot_reports(reports: Frames) -> DataFrame:
    """Unpivot reports into metric rows keyed by report name and segment (first column or 'all')."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        segment_expr = (
            "'all'" if name in KPI_REPORTS else f"CAST({report.columns[0]} AS string)"
        )
        labelled_df = derive(
            report, report_name=to_sql_literals(name), segment=segment_expr
        )
        text_columns = {"product_description"}.intersection(report.columns)
        metrics_df = unpivot_metrics(
            labelled_df, "report_name", "segment", *text_columns, value_type="double"
        )
        description_expr = (
            "product_description"
            if text_columns
            else "string(NULL) AS product_description"
        )
        return metrics_df.selectExpr(
            "report_name", "segment", "metric", "value", description_expr
        )

    return union_all(*map(unpivot_report, reports, reports.values()))


def export_reports_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the cleaned tables, export all 18 reports as CSV and return each report's size."""
    transactions = build_transactions(
        read_table(spark, data_dir, "invoice_lines"), by_date=True
    )
    output = resolve_output_folder(spark, output)
    warehouse = open_warehouse(spark, output, database)
    published_df = publish_transactions(transactions, warehouse, keep_date_ranges)
    derived_tables = {
        "products": cast_decimals_to_double(build_products(published_df)),
        "data_quality_issues": quality.ordered_issue_log(published_df),
    }
    write_concurrently(derived_tables, warehouse.publish)
    return export_reports(warehouse, output)


def materialize_reports_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the six reports used by ticket investigations and return all stored metrics.

    Reports are built from the transactions published under ``output``, and the job fails if there
    are none. Raw lines in ``data_dir`` are cleaned only in a trial run (no ``output``).
    """
    output_dir = resolve_output_folder(spark, output)
    warehouse = open_warehouse(spark, output_dir, database)
    if not output:
        warehouse.publish("transactions", clean_transactions(spark, data_dir))
    published_reports = publish_reports(warehouse, EVIDENCE_REPORTS)
    export_csv(profile_tables(published_reports), output_dir, "report_table_sizes")
    return _unpivot_reports(published_reports).drop("product_description")


def stored_reports_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reports: Sequence[str] = REPORTS,
) -> DataFrame:
    """Export reports from published tables, without reading raw lines, and return all metrics.

    ``data_dir`` is the output location of a refresh or load job, or a folder with the archive.
    """
    if unknown := [name for name in reports if name not in REPORTS]:
        raise InputError(f"Unknown reports: {', '.join(unknown)}")
    table_names = sorted(
        {
            t
            for name in reports
            for t in _REPORT_SOURCE_TABLES.get(name, ["transactions"])
        }
    )
    warehouse = open_warehouse(spark, data_dir)
    if warehouse.root.exists():
        tables = warehouse.tables(*table_names)
    else:
        tables = dict(
            zip(
                table_names,
                read_tables(
                    spark, data_dir, *map(_ARCHIVE_TABLE_NAMES.get, table_names)
                ),
            )
        )
    return _unpivot_reports(
        export_all(
            build_reports_from_stored_tables(tables, reports),
            resolve_output_folder(spark, output),
        )
    )


def approx_distinct_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct invoices, products and customers."""
    sketches = monthly_sketches(read_report_lines(spark, data_dir))
    warehouse = open_warehouse(spark, resolve_output_folder(spark, output), database)
    return estimate_periods(warehouse.publish("monthly_sketches", sketches))
