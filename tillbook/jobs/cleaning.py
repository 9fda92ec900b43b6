"""Jobs that clean raw lines and export or publish the resulting transactions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.measures import summarize
from tillbook.functions.money import cast_decimals_to_double
from tillbook.jobs.ingest import store_workbooks
from tillbook.jobs.running import export_all, resolve_output_folder, write_concurrently
from tillbook.plans.cleaning import build_transactions, read_raw_lines
from tillbook.plans.kpis import cleaning_metrics
from tillbook.plans.masters import build_customers, build_products
from tillbook.plans.quality import ordered_issue_log
from tillbook.plans.sample import sample_transactions
from tillbook.sources.deliveries import read_workbooks
from tillbook.sources.exchange import choose_compression, export_csv
from tillbook.sources.layout import keep_date_ranges, publish_transactions
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse, open_warehouse

DERIVED_TABLES = ("products", "customers", "data_quality_issues", "cleaning_summary")
_LINE_TABLES = ("transactions", "data_quality_issues")


def write_derived_tables(
    raw_lines: DataFrame,
    transactions: DataFrame,
    write: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Write the four tables derived from stored transactions and return the written tables.

    The summary is written last, using independent counts of the raw input, the transactions and
    the written issue log.
    """
    derived = {
        "products": build_products(transactions),
        "customers": build_customers(transactions),
        "data_quality_issues": ordered_issue_log(transactions),
    }
    written = write_concurrently(derived, write)
    summary = cleaning_metrics(
        transactions,
        raw_rows=raw_lines,
        data_quality_issue_records=written["data_quality_issues"],
    )
    return written | {"cleaning_summary": write("cleaning_summary", summary)}


def export_cleaned_tables(
    raw_lines: DataFrame, output: str, compression: str | None = None
) -> dict[str, DataFrame]:
    """Clean raw lines, and export the transactions and the four tables derived from them."""
    compression = compression or choose_compression(raw_lines)

    def export(name: str, df: DataFrame) -> DataFrame:
        return export_csv(
            df, output, name, compression if name in _LINE_TABLES else "none"
        )

    transactions = materialize(build_transactions(raw_lines, by_date=True))
    export("transactions", transactions)
    return {"transactions": transactions} | write_derived_tables(
        raw_lines, transactions, export
    )


def publish_derived_tables(
    warehouse: Warehouse, raw_lines: DataFrame
) -> dict[str, DataFrame]:
    """Publish the four derived tables from the transactions already published for ``raw_lines``."""

    def publish(name: str, df: DataFrame) -> DataFrame:
        return warehouse.publish(name, cast_decimals_to_double(df))

    return write_derived_tables(raw_lines, warehouse.table("transactions"), publish)


def clean_data_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Clean the raw lines and export transactions, products, customers, issue log and summary.

    Returns the summary. The raw input is checked before anything is written and never changed.
    Transactions too many for a spreadsheet, and their log, are gzipped unless ``compression`` is
    ``none``.
    """
    raw_lines = read_table(spark, data_dir, "invoice_lines")
    exports = export_cleaned_tables(
        raw_lines, resolve_output_folder(spark, output), compression
    )
    return cast_decimals_to_double(exports["cleaning_summary"])


def clean_workbooks_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Run the cleaning job on the lines of all valid workbooks and return the transactions."""
    delivery = read_workbooks(spark, data_dir, in_order=True)
    output = resolve_output_folder(spark, output)
    raw_lines = (
        store_workbooks(delivery, output)
        .filter("reason IS NULL")
        .select(*schemas.RAW_LINES)
    )
    return export_cleaned_tables(raw_lines, output, compression)["transactions"]


def csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Export the cleaned transactions as CSV and return the data read back from the export.

    Exports too large for a spreadsheet are gzipped unless ``compression`` is ``none``.
    """
    raw_lines = read_table(spark, data_dir, "invoice_lines")
    transactions = build_transactions(raw_lines, by_date=True)
    output = resolve_output_folder(spark, output)
    return export_csv(
        transactions,
        output,
        "transactions",
        compression or choose_compression(raw_lines),
    )


def partitioned_layout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the cleaned transactions partitioned by month and return per-partition statistics."""
    transactions = build_transactions(
        read_table(spark, data_dir, "invoice_lines"), by_date=True
    )
    warehouse = open_warehouse(spark, resolve_output_folder(spark, output), database)
    return summarize(
        publish_transactions(transactions, warehouse, keep_date_ranges),
        "invoice_year_month",
        row_count="count(*)",
        first_invoice_date="min(invoice_date)",
        last_invoice_date="max(invoice_date)",
        min_raw_row_id="min(raw_row_id)",
        max_raw_row_id="max(raw_row_id)",
    )


def review_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a deterministic 1,000-line sample for review, along with its issue log rows."""
    sample = materialize(sample_transactions(read_raw_lines(spark, data_dir)))
    exports = {
        "transactions_sample": sample.orderBy("raw_row_id"),
        "data_quality_issues_sample": ordered_issue_log(sample),
    }
    export_all(exports, resolve_output_folder(spark, output))
    return sample
