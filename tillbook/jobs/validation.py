"""Validation jobs: run the suite on stored data sets and save the results.

The jobs return their results even if checks fail. The CLI uses ``count_failures`` on the results
to determine its exit status.
"""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.columns import derive, to_sql_literals
from tillbook.functions.money import AMOUNT_TYPE, cast_decimals_to_double
from tillbook.jobs.cleaning import publish_derived_tables
from tillbook.jobs.loading import LOADED_TABLES, export_unreadable_cells
from tillbook.jobs.running import Frames, export_all, resolve_output_folder
from tillbook.plans.cleaning import build_transactions
from tillbook.plans.kpis import EXECUTIVE_MEASURES, executive_kpis
from tillbook.plans.validation import (
    DATA_SETS,
    ISSUES,
    TRANSACTIONS,
    run_audit,
    count_outcomes,
)
from tillbook.sources.exchange import export_csv, read_csv
from tillbook.sources.files import Location
from tillbook.sources.foreign_csv import read_external_csv
from tillbook.sources.layout import keep_date_ranges, publish_transactions
from tillbook.sources.tables import read_table, table_path
from tillbook.sources.versions import resolve_current_version
from tillbook.sources.warehouse import SCHEMA_FILE, open_warehouse, read_version

log = logging.getLogger(__name__)

ARCHIVE_TABLES = {
    TRANSACTIONS: "archive_transactions",
    "products": "archive_products",
    "customers": "archive_customers",
    ISSUES: "archive_issues",
    "cleaning_summary": "archive_metrics",
    "executive_kpi_summary": "archive_metrics",
}

_CSV_SCHEMAS = {
    **LOADED_TABLES,
    "executive_kpi_summary": dict.fromkeys(EXECUTIVE_MEASURES, schemas.MONEY_TYPE)
    | schemas.METRICS,
}

_DETAILS_TABLE = "validation_failure_details"
_DETAIL_COLUMNS = {
    **dict.fromkeys(("validation_name", "severity", "detail"), "string"),
    "value": AMOUNT_TYPE,
    "notes": "string",
}


def count_failures(results: DataFrame) -> int:
    """Count failed checks of either severity. Skipped checks are not counted."""
    return results.filter("status = 'FAIL'").count()


def _read_data_set(location: Location, name: str) -> DataFrame:
    version = resolve_current_version(location)
    if version.names(SCHEMA_FILE):
        return read_version(version)
    if location.path.rstrip("/").endswith(".parquet") or location.names("*.parquet"):
        return location.spark.read.parquet(location.path)
    return read_external_csv(location.spark, location.path, _CSV_SCHEMAS[name])


def validate_tables(
    spark: SparkSession, tables: Frames, output: str, sampled: Collection[str] = ()
) -> DataFrame:
    """Run the suite, export its results, summary and failure details, and return the results."""
    scope = "sample" if sampled else "full"
    log.info("Validation scope: %s %s", scope, ", ".join(sampled))
    results, details = run_audit(spark, tables, sampled)
    exported_df = export_csv(
        derive(results, scope=to_sql_literals(scope)), output, "validation_results"
    )
    export_unreadable_cells(tables, output)
    export_all(
        {"validation_summary": count_outcomes(exported_df), _DETAILS_TABLE: details},
        output,
    )
    return cast_decimals_to_double(exported_df)


def validate(
    spark: SparkSession,
    locations: Mapping[str, str],
    output: str,
    samples: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate the six data sets at the given locations: Parquet, CSV or published tables.

    If the transactions or the issue log are missing, fall back to their entry in ``samples``.
    """

    def get_existing_locations(paths: Mapping[str, str]) -> dict[str, Location]:
        candidates = {name: Location(spark, path) for name, path in paths.items()}
        return {
            name: location for name, location in candidates.items() if location.exists()
        }

    full_locations = get_existing_locations(locations)
    sample_locations = get_existing_locations(samples or {})
    tables = {
        name: _read_data_set(location, name)
        for name, location in (sample_locations | full_locations).items()
    }
    return validate_tables(
        spark,
        tables,
        output,
        sampled=sorted(sample_locations.keys() - full_locations.keys()),
    )


def _archive_locations(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, table) for name, table in ARCHIVE_TABLES.items()}


def validate_archive_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all 50 checks on the archived year's tables and reported metrics."""
    return validate(
        spark, _archive_locations(data_dir), resolve_output_folder(spark, output)
    ).drop("scope")


def validation_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the archive, and return the number of checks by status and severity."""
    return count_outcomes(validate_archive_job(spark, data_dir, output))


def validation_failure_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the archive, and return the violations or discrepancy for each failed check."""
    output = resolve_output_folder(spark, output)
    validate_archive_job(spark, data_dir, output)
    return cast_decimals_to_double(
        read_csv(spark, f"{output}/{_DETAILS_TABLE}", _DETAIL_COLUMNS)
    )


def validate_sample_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate using the archived transactions and issues as samples of the full tables.

    Full tables named ``transactions`` and ``data_quality_issues`` take precedence if they exist
    in ``data_dir``. On samples, the rules run but published metrics are not reconciled.
    """
    archive = _archive_locations(data_dir)
    samples = {name: archive[name] for name in (TRANSACTIONS, ISSUES)}
    locations = archive | {name: table_path(data_dir, name) for name in samples}
    return validate(spark, locations, resolve_output_folder(spark, output), samples)


def validate_outputs_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the cleaned tables and executive KPIs, and run all 50 checks on the stored data."""
    raw_df = read_table(spark, data_dir, "invoice_lines")
    output = resolve_output_folder(spark, output)
    warehouse = open_warehouse(spark, output, database)
    transactions = build_transactions(raw_df, by_date=True)
    published_df = publish_transactions(transactions, warehouse, keep_date_ranges)
    publish_derived_tables(warehouse, raw_df)
    warehouse.publish(
        "executive_kpi_summary", cast_decimals_to_double(executive_kpis(published_df))
    )
    return validate_tables(spark, warehouse.tables(*DATA_SETS), output).drop("scope")
