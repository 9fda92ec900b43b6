"""Consolidate deliveries from all outlets into one cleaned table and reconcile counts per file."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook import labels, schemas
from tillbook.errors import ReconciliationError, InputError
from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_sql_literals
from tillbook.functions.measures import summarize
from tillbook.functions.money import cast_decimals_to_double, cents, zero_if_null
from tillbook.jobs.cleaning import publish_derived_tables
from tillbook.jobs.ingest import store_csv_files, store_workbooks
from tillbook.jobs.running import resolve_output_folder
from tillbook.operators.joins import union_all
from tillbook.plans import cleaning
from tillbook.schemas import FILE_KEY
from tillbook.sources.deliveries import (
    Delivery,
    has_delivery,
    read_csv_files,
    read_workbooks,
)
from tillbook.sources.exchange import export_csv
from tillbook.sources.files import Location
from tillbook.sources.layout import keep_date_ranges, publish_transactions
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table, require_columns, table_path
from tillbook.sources.warehouse import open_warehouse

build_transactions = partial(cleaning.build_transactions, by_date=True)

_INGEST_FUNCTIONS = {"workbook": store_workbooks, "csv": store_csv_files}
_RECONCILIATION_CONDITION = (
    "raw_rows = quarantined_rows + cleaned_transaction_rows "
    "AND data_quality_issue_records = raised_flags"
)


def _find_deliveries(
    spark: SparkSession, data_dir: str, workbooks: str | None, csv_files: str | None
) -> dict[str, Delivery]:
    deliveries = {}
    if Location(spark, table_path(data_dir, "invoice_lines")).exists():
        raw_lines = read_table(spark, data_dir, "invoice_lines")
        lines = require_columns(raw_lines, ["source_file"], "invoice_lines").selectExpr(
            "source_file AS file_name", "string(NULL) AS reason", *schemas.RAW_COLUMNS
        )
        deliveries["table"] = Delivery(lines.select("file_name").limit(0), lines)
    if workbooks or has_delivery(spark, data_dir, "xlsx"):
        deliveries["workbook"] = read_workbooks(spark, workbooks or data_dir)
    if csv_files or has_delivery(spark, data_dir, "csv"):
        deliveries["csv"] = read_csv_files(spark, csv_files or data_dir)
    if not deliveries:
        raise InputError(
            f"Missing input: {data_dir} has no invoice_lines, workbooks or CSV files"
        )
    return deliveries


def _ingest_delivery(kind: str, delivery: Delivery, output: str) -> DataFrame:
    """Ingest a delivery and tag each row with a ``role``: line, quarantined, rejected or listed."""
    ingested = (
        _INGEST_FUNCTIONS[kind](delivery, output)
        if kind in _INGEST_FUNCTIONS
        else delivery.decoded
    )
    is_record = "record IS NOT NULL" if "record" in ingested.columns else "false"
    role = f"if(reason IS NULL, 'line', if({is_record}, 'quarantined', 'rejected'))"
    tagged = union_all(
        derive(ingested, role=role), derive(delivery.files, role="'listed'")
    )
    return derive(tagged, file_kind=to_sql_literals(kind)).select(
        *FILE_KEY, "role", *schemas.RAW_COLUMNS
    )


def build_reconciliation_report(
    delivered: DataFrame, transactions: DataFrame, issues: DataFrame
) -> DataFrame:
    """Return one row per file, with independent counts of the input, transactions and issue log."""
    summaries = (
        summarize(
            delivered,
            *FILE_KEY,
            rejections="count_if(role = 'rejected')",
            raw_rows="count_if(role IN ('line', 'quarantined'))",
            quarantined_rows="count_if(role = 'quarantined')",
        ),
        summarize(
            transactions,
            *FILE_KEY,
            cleaned_transaction_rows=m.LINE_COUNT,
            duplicate_rows=m.count_lines_where("is_duplicate_row"),
            raised_flags=m.raised_flags(*(issue.flag for issue in labels.ISSUES)),
            completed_sales_amount=m.COMPLETED_SALES,
            cancelled_amount=m.CANCELLED_AMOUNT,
        ),
        summarize(issues, *FILE_KEY, data_quality_issue_records=m.LINE_COUNT),
    )
    count_cols = (
        "raw_rows",
        "quarantined_rows",
        "cleaned_transaction_rows",
        "duplicate_rows",
    )
    count_cols += ("data_quality_issue_records", "raised_flags")
    return summarize(
        union_all(*summaries),
        *FILE_KEY,
        outcome="if(sum(rejections) > 0, 'rejected', 'loaded')",
        **{name: zero_if_null(f"sum({name})") for name in count_cols},
        completed_sales_amount=cents(zero_if_null(m.COMPLETED_SALES)),
        cancelled_amount=cents(zero_if_null(m.CANCELLED_AMOUNT)),
    )


def consolidate_deliveries_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    workbooks: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Clean invoice lines, workbooks and CSV files together and return a per-file reconciliation.

    Reads whichever of the three sources exist in ``data_dir``; ``workbooks`` and ``csv_files``
    override the folders for those. Duplicates are detected across all sources, and every
    transaction and issue log row records its source file. If reconciliation fails, the job raises
    after writing all outputs.
    """
    deliveries = _find_deliveries(spark, data_dir, workbooks, csv_files)
    output = resolve_output_folder(spark, output)
    delivered = union_all(
        *(_ingest_delivery(*entry, output) for entry in deliveries.items())
    )
    lines = delivered.filter("role = 'line'").drop("role")
    raw_lines = materialize(derive(lines, src_pos="monotonically_increasing_id()"))
    warehouse = open_warehouse(spark, output, database)
    cleaned = build_transactions(raw_lines, *FILE_KEY)
    transactions = publish_transactions(cleaned, warehouse, keep_date_ranges)
    issues = publish_derived_tables(warehouse, lines)["data_quality_issues"]
    report = materialize(build_reconciliation_report(delivered, transactions, issues))
    export_csv(
        report.drop("raised_flags").orderBy(*FILE_KEY), output, "delivery_ledger"
    )
    if mismatch_count := report.filter(f"NOT ({_RECONCILIATION_CONDITION})").count():
        raise ReconciliationError(
            f"{mismatch_count} files do not balance; see {output}/delivery_ledger"
        )
    return cast_decimals_to_double(report.drop("raised_flags"))
