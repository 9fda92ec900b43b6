"""Input tables, each stored in a data folder as a Parquet file or folder ``<table>.parquet``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillbook import schemas
from tillbook.errors import InputError
from tillbook.operators.joins import estimate_size_bytes
from tillbook.sources.files import Location
from tillbook.sources.warehouse import Warehouse, open_warehouse

# Required columns per input. Archive tables are omitted because validation reports their gaps.
REQUIRED_COLUMNS = {
    "invoice_lines": schemas.RAW_LINES,
    "line_corrections": schemas.LINE_CORRECTIONS,
    "workbooks": ("file_name", "file_bytes"),
    "csv_files": ("file_name", "file_text"),
    "support_tickets": schemas.SUPPORT_TICKETS,
    "ticket_playbook": schemas.TICKET_PLAYBOOK,
    "archive_metrics": schemas.ANNOUNCED_METRICS,
}

# Spark's default minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def require_paths(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Check that all input paths exist, or raise ``InputError`` listing the missing ones."""
    missing = [
        f"{name} ({path})"
        for name, path in paths.items()
        if not Location(spark, path).exists()
    ]
    if missing:
        raise InputError(f"Missing input: {', '.join(missing)}")


def require_columns(df: DataFrame, columns: Iterable[str], name: str) -> DataFrame:
    """Return ``df``, or raise listing all missing columns. Case-insensitive, like Spark."""
    existing_columns = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in existing_columns]
    if missing:
        raise InputError(f"{name} lacks columns: {', '.join(missing)}")
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read input tables, after checking that all exist and have their required columns."""
    paths = {name: table_path(data_dir, name) for name in names}
    require_paths(spark, paths)
    return [
        require_columns(spark.read.parquet(path), REQUIRED_COLUMNS.get(name, ()), name)
        for name, path in paths.items()
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, with the same validation as ``read_tables``."""
    return read_tables(spark, data_dir, name)[0]


def find_warehouse(spark: SparkSession, location: str) -> Warehouse | None:
    """Return the warehouse at a location, or None if it is missing or the folder has raw lines."""
    warehouse = open_warehouse(spark, location)
    has_raw_lines = Location(spark, table_path(location, "invoice_lines")).exists()
    return warehouse if not has_raw_lines and warehouse.root.exists() else None


def underutilizes_cores(df: DataFrame, share: float = 1) -> bool:
    """Return whether scanning the fraction ``share`` of a table would use under half the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return 2 * share * estimate_size_bytes(df) < num_cores * _SMALLEST_SPLIT_BYTES


def repartition_raw_lines(raw_df: DataFrame) -> DataFrame:
    """Repartition across all cores in contiguous blocks, so an invoice's lines stay together."""
    num_cores = raw_df.sparkSession.sparkContext.defaultParallelism
    return raw_df.repartition(num_cores, expr("shiftright(src_pos, 8)"))


def spread(raw_df: DataFrame, share: float = 1) -> DataFrame:
    """Repartition a small table of raw lines to parse on all cores. A large one is not shuffled."""
    return (
        repartition_raw_lines(raw_df) if underutilizes_cores(raw_df, share) else raw_df
    )
