"""Load external CSV datasets into tables that can be queried with SQL."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.columns import derive, to_sql_literals
from tillbook.jobs.running import Frames, resolve_output_folder, write_concurrently
from tillbook.operators.joins import union_all
from tillbook.plans.insights import profile_tables
from tillbook.sources.exchange import export_csv
from tillbook.sources.files import Location
from tillbook.sources.foreign_csv import (
    UNREADABLE_CELLS_COLUMN,
    read_external_csv,
    unreadable_cells,
)
from tillbook.sources.tables import require_columns, require_paths
from tillbook.sources.warehouse import open_warehouse

LOADED_TABLES = {
    "transactions": schemas.DELIVERED_TRANSACTIONS,
    "products": schemas.PRODUCTS,
    "customers": schemas.CUSTOMERS,
    "data_quality_issues": schemas.ISSUE_LOG,
    "cleaning_summary": schemas.METRICS,
    "support_tickets": schemas.SUPPORT_TICKETS,
}


def _csv_path(folder: Location, name: str) -> str:
    """Return the path of ``<name>.csv`` if it exists, else the ``<name>`` folder of part files."""
    single_file = folder / f"{name}.csv"
    return single_file.path if single_file.exists() else (folder / name).path


def export_unreadable_cells(datasets: Frames, output: str) -> None:
    """Export the cells that failed to parse. Does nothing if no dataset was read from CSV."""
    parse_errors = [
        derive(unreadable_cells(df), data_set=to_sql_literals(name))
        for name, df in datasets.items()
        if UNREADABLE_CELLS_COLUMN in df.columns
    ]
    if parse_errors:
        export_csv(union_all(*parse_errors), output, "unreadable_cells")


def import_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    data_set: str = "transactions",
) -> DataFrame:
    """Overwrite one typed table from an external CSV file or folder of CSV files.

    Derived columns are not recomputed. Empty cells become null and flags become booleans.
    Cells that fail to parse are exported with their source file and raw text, and listed in the
    row's ``unreadable_columns``.
    """
    require_paths(spark, {data_set: data_dir})
    schema = (
        schemas.TRANSACTIONS if data_set == "transactions" else LOADED_TABLES[data_set]
    )
    parsed = read_external_csv(spark, data_dir, schema, keep_empty=False)
    typed = require_columns(parsed, schema, data_set).selectExpr(
        *schema,
        f"array_join({UNREADABLE_CELLS_COLUMN}.column_name, ',') AS unreadable_columns",
    )
    output = resolve_output_folder(spark, output)
    export_unreadable_cells({data_set: parsed}, f"{output}/{data_set}_import")
    return open_warehouse(spark, output, database).publish(data_set, typed)


def load_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite six tables from the CSV datasets in a folder, and return the size of each.

    Rows are loaded as is; data quality checks are left to the validation job.
    A cell that cannot be cast to its column's type is loaded as null and its raw text is exported.
    """
    paths = {name: _csv_path(Location(spark, data_dir), name) for name in LOADED_TABLES}
    require_paths(spark, paths)
    datasets = {
        name: require_columns(
            read_external_csv(spark, paths[name], schema), schema, name
        )
        for name, schema in LOADED_TABLES.items()
    }
    output = resolve_output_folder(spark, output)
    export_unreadable_cells(datasets, output)
    tables = {name: df.drop(UNREADABLE_CELLS_COLUMN) for name, df in datasets.items()}
    loaded = write_concurrently(tables, open_warehouse(spark, output, database).publish)
    return export_csv(profile_tables(loaded), output, "load_summary")
