"""CSV exchange with external systems: UTF-8, a header row, comma delimiters and doubled quotes.

An empty field is null and ``""`` is an empty string, so every value round-trips without loss.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import Schema, to_ddl
from tillbook.sources.files import Location
from tillbook.sources.versions import VersionStore, resolve_current_version

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size to limit the work per read task.
_RECORDS_PER_FILE = 1_000_000

COMPRESSIONS = ("none", "gzip")
_SPREADSHEET_ROWS = 1 << 20
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def choose_compression(stored_df: DataFrame) -> str:
    """Choose no compression if the rows fit in a spreadsheet; gzip larger, machine-read exports."""
    return "gzip" if stored_df.count() >= _SPREADSHEET_ROWS else "none"


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV export, failing if a header or value does not match the schema."""
    # Spark's default nullValue, the empty string, would also match "". Use a sentinel that no field matches.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(to_ddl(schema)).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel
    )
    return reader.csv(
        resolve_current_version(Location(spark, path)).path,
        enforceSchema=False,
        mode="FAILFAST",
    )


def export_csv(
    df: DataFrame, output: str, name: str, compression: str = "none"
) -> DataFrame:
    """Replace the export ``name`` under ``output`` and return a DataFrame that reads it back."""
    spark = df.sparkSession
    writer = df.write.options(
        **_CSV_OPTIONS,
        **_FAST_GZIP_OPTIONS,
        compression=compression,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )
    version = VersionStore(Location(spark, output) / name).add(
        lambda target: writer.csv(target.path, "append")
    )
    return read_csv(spark, version.path, dict(df.dtypes))
