"""Jobs that merge changes into stored data: line corrections, restatements and master tables.

Each result is computed without modifying its inputs and published as a new version, so reruns
are idempotent and an interrupted run leaves the previous version readable.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.jobs.running import resolve_output_folder
from tillbook.plans import corrections, masters
from tillbook.plans.cleaning import clean_lines
from tillbook.plans.kpis import monthly_kpis
from tillbook.sources.exchange import export_csv
from tillbook.sources.files import Location
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_tables, spread, table_path
from tillbook.sources.warehouse import open_warehouse


def merge_line_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish a copy of the raw lines with corrections applied, and export the change counts."""
    raw_lines, change_log = read_tables(
        spark, data_dir, "invoice_lines", "line_corrections"
    )
    output = resolve_output_folder(spark, output)
    changes = materialize(corrections.get_latest_changes(change_log))
    warehouse = open_warehouse(spark, output, database)
    merged = warehouse.publish(
        "corrected_lines", corrections.apply_changes(raw_lines, changes)
    )
    export_csv(
        corrections.count_change_types(raw_lines, changes), output, "correction_summary"
    )
    return merged


def restate_monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Restate the months affected by corrections, and compare each KPI with its published value.

    The report before corrections is kept as ``monthly_kpis_as_published``, and the restated one
    as ``monthly_kpis_restated``. Raw lines are cleaned only when they have changed, and are stored
    partitioned by month. New corrections recompute only the affected months; the rest are reused.
    """
    table_names = ("invoice_lines", "line_corrections")
    raw_lines, change_log = read_tables(spark, data_dir, *table_names)
    raw_signature, log_signature = (
        Location(spark, table_path(data_dir, name)).signature() for name in table_names
    )
    warehouse = open_warehouse(spark, resolve_output_folder(spark, output), database)
    month_col = corrections.MONTH
    lines = warehouse.refresh(
        "monthly_lines",
        raw_signature,
        lambda: corrections.monthly_lines(spread(raw_lines)),
        [month_col],
    )
    published = warehouse.refresh(
        "monthly_kpis_as_published", raw_signature, lambda: monthly_kpis(lines)
    )

    def restate() -> DataFrame:
        changes = materialize(corrections.get_latest_changes(change_log))
        return corrections.restate_months(published, lines, changes)

    restated = warehouse.refresh(
        "monthly_kpis_restated", f"{raw_signature}\n{log_signature}", restate
    )
    return cast_decimals_to_double(
        corrections.compare_monthly_reports(published, restated)
    )


def _upsert_master(
    old: DataFrame,
    new: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    name: str,
    output: str | None,
    database: str | None,
) -> DataFrame:
    spark, key_col = old.sparkSession, new.columns[0]
    output = resolve_output_folder(spark, output)
    validated = masters.validate_keys(old, key_col)
    export_csv(validated.quarantined, output, f"quarantined_{name}")
    merged = cast_decimals_to_double(merge(validated.usable, new))
    return open_warehouse(spark, output, database).publish(f"merged_{name}", merged)


def customer_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert this year's customer metrics into the archived table to maintain lifetime totals."""
    archived, raw_lines = read_tables(
        spark, data_dir, "archive_customers", "invoice_lines"
    )
    updates = masters.build_customers(clean_lines(spread(raw_lines)))
    return _upsert_master(
        archived, updates, masters.merge_customers, "customers", output, database
    )


def product_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert this year's product metrics into the archived table, keeping unsold products."""
    archived, raw_lines = read_tables(
        spark, data_dir, "archive_products", "invoice_lines"
    )
    updates = masters.build_products(clean_lines(spread(raw_lines)))
    return _upsert_master(
        archived, updates, masters.merge_products, "products", output, database
    )
