"""Read raw invoice lines from delivered workbooks and CSV files.

The input is either a table with one row per file or a plain folder. Decoding returns one DataFrame
of lines and errors: error rows have a ``reason``, so a bad file does not fail the job. In a folder,
every entry with a matching suffix (case-insensitive) is either read or rejected with a reason.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.errors import InputError
from tillbook.functions.columns import derive
from tillbook.operators.joins import union_all
from tillbook.sources import xlsx
from tillbook.sources.csv_records import (
    build_unquote_expr,
    build_split_fields_expr,
    read_records,
)
from tillbook.sources.files import Location
from tillbook.sources.tables import underutilizes_cores, read_table, table_path

cloudpickle.register_pickle_by_value(xlsx)

_RAW_COLUMNS_SCHEMA = dict.fromkeys(schemas.RAW_COLUMNS, "string")
_DECODED_SCHEMA = {
    "file_name": "string",
    "reason": "string",
    "sheet_row": "int",
    **_RAW_COLUMNS_SCHEMA,
}
_BATCH_ROWS = 10_000

# RFC 4180 grammar. All quantifiers are possessive, so matching takes linear time.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?)++'
_HEADER_PATTERN = ",".join(f'(?:{header}|"{header}")' for header in schemas.HEADERS)
_LEADING_HEADER_PATTERN = rf"^[\r\n]*+{_HEADER_PATTERN}(?:[\r\n]|\z)"
_RECORD_BATCH_PATTERN = rf"(?:{_RECORD_PATTERN}[\r\n]*+){{1,{_BATCH_ROWS}}}+"

# Source table for each file type, keyed by file suffix.
TABLES_BY_SUFFIX = {"xlsx": "workbooks", "csv": "csv_files"}

_WRONG_HEADER_REASON = "wrong header"


class Delivery(NamedTuple):
    """The ``file_name`` of every delivered file, and the decoded lines and error rows."""

    files: DataFrame
    decoded: DataFrame


def _build_case_insensitive_glob(suffix: str) -> str:
    return "*." + "".join(f"[{letter}{letter.upper()}]" for letter in suffix)


def _has_table(spark: SparkSession, folder: str, suffix: str) -> bool:
    return Location(spark, table_path(folder, TABLES_BY_SUFFIX[suffix])).exists()


def has_delivery(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Return whether the folder contains files with the suffix or the corresponding table."""
    file_names = Location(spark, folder).names(_build_case_insensitive_glob(suffix))
    return bool(file_names) or _has_table(spark, folder, suffix)


def _create_file_names_df(spark: SparkSession, file_names: list[str]) -> DataFrame:
    return spark.createDataFrame(
        pyarrow.table({"file_name": pyarrow.array(file_names, "string")})
    )


def _list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    if file_names := Location(spark, folder).names(
        _build_case_insensitive_glob(suffix)
    ):
        return _create_file_names_df(spark, file_names)
    raise InputError(
        f"Missing input: {folder} has no {TABLES_BY_SUFFIX[suffix]} table or .{suffix} files"
    )


def _find_skipped_files(listing_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return the listed entries that Spark's readers skipped, each with a reason."""
    reason_expr = """CASE
        WHEN file_name RLIKE '^[_.]' THEN 'hidden by the first character of its name; rename it'
        ELSE 'empty, or not a file'
    END"""
    return derive(
        listing_df.join(loaded_df.select("file_name"), "file_name", "anti"),
        reason=reason_expr,
    )


def read_workbooks(
    spark: SparkSession, folder: str, in_order: bool = False
) -> Delivery:
    """Read the folder's ``workbooks`` table, falling back to its XLSX files.

    With ``in_order``, lines get a ``src_pos`` ordered by file name and then sheet row. Only the
    compressed files need sorting, since decoding preserves their order.
    """
    if _has_table(spark, folder, "xlsx"):
        listing_df = files_df = read_table(spark, folder, "workbooks")
        skipped_dfs = []
    else:
        listing_df = _list_files(spark, folder, "xlsx")
        files_df = spark.read.load(
            str(folder),
            "binaryFile",
            pathGlobFilter=_build_case_insensitive_glob("xlsx"),
        )
        files_df = files_df.selectExpr(
            "substring_index(path, '/', -1) file_name", "content file_bytes"
        )
        skipped_dfs = [_find_skipped_files(listing_df, files_df)]
    if underutilizes_cores(files_df):
        repartition = files_df.repartitionByRange if in_order else files_df.repartition
        files_df = repartition(spark.sparkContext.defaultParallelism, "file_name")
    elif in_order:
        files_df = files_df.repartitionByRange("file_name")
    if in_order:
        decoded_df = decode_workbooks(files_df.sortWithinPartitions("file_name"))
        decoded_df = derive(decoded_df, src_pos="monotonically_increasing_id()")
    else:
        decoded_df = decode_workbooks(files_df)
    return Delivery(listing_df.select("file_name"), union_all(decoded_df, *skipped_dfs))


def read_csv_files(spark: SparkSession, folder: str) -> Delivery:
    """Read the folder's ``csv_files`` table, falling back to its CSV files, which can be any size."""
    if _has_table(spark, folder, "csv"):
        files_df = read_table(spark, folder, "csv_files")
        return Delivery(files_df.select("file_name"), decode_csv_files(files_df))
    listing_df = _list_files(spark, folder, "csv")
    records_df, headers, header_index_by_file = read_records(
        spark, folder, _build_case_insensitive_glob("csv")
    )
    expected_index = (
        headers.index(schemas.HEADERS) if schemas.HEADERS in headers else -1
    )
    rejected_df = _create_file_names_df(
        spark,
        [
            name
            for name, index in header_index_by_file.items()
            if index != expected_index
        ],
    )
    decoded_df = _decode_records(
        union_all(records_df.where(f"header = {expected_index}"), rejected_df)
    )
    skipped_df = _find_skipped_files(
        listing_df, _create_file_names_df(spark, list(header_index_by_file))
    )
    return Delivery(listing_df, union_all(decoded_df, skipped_df))


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode each workbook's first sheet in row order, or emit one error row if it is rejected."""
    headers = schemas.HEADERS
    null_cells = [None] * len(_RAW_COLUMNS_SCHEMA)
    schema = StructType.fromDDL(schemas.to_ddl(_DECODED_SCHEMA))
    arrow_schema = to_arrow_schema(schema)
    batch_size = _BATCH_ROWS

    def parse_workbook(file_name: str, content: bytes) -> list[tuple]:
        try:
            lines = xlsx.read_first_sheet(content, headers, "InvoiceDate")
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt archive can raise almost any exception from the zip, zlib or XML layers.
            return [(file_name, f"{type(error).__name__}: {error}", None, *null_cells)]
        return [
            (file_name, None, row_number, *lines[row_number])
            for row_number in sorted(lines)
        ]

    def decode_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file_name, content in zip(*batch.columns)
            for row in parse_workbook(file_name.as_py(), content.as_py())
        )
        while chunk := list(islice(rows, batch_size)):
            yield pyarrow.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return files_df.select("file_name", "file_bytes").mapInArrow(decode_batches, schema)


def _decode_records(records_df: DataFrame) -> DataFrame:
    """Split ``(file_name, record)`` rows into fields. A null record marks an invalid file header."""
    reason_expr = f"""CASE
        WHEN record IS NULL THEN '{_WRONG_HEADER_REASON}'
        WHEN NOT array_size(fields) <=> {len(_RAW_COLUMNS_SCHEMA)} THEN 'not eight well-formed fields'
    END"""
    validated_df = derive(
        derive(records_df, fields=build_split_fields_expr("record")), reason=reason_expr
    )
    return derive(validated_df, fields="if(reason IS NULL, fields, NULL)").selectExpr(
        *("file_name", "reason", "if(reason IS NULL, NULL, record) AS record"),
        *(
            f"{build_unquote_expr(f'fields[{index}]')} AS {column}"
            for index, column in enumerate(_RAW_COLUMNS_SCHEMA)
        ),
    )


def decode_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse each record into eight unquoted, untrimmed fields. Empty fields become null.

    A malformed record keeps its text in ``record`` and gets a ``reason``. A file with an invalid
    header produces one row with a reason and no record. Files are split into batches of records
    and repartitioned, so a large file is parsed by many tasks.
    """

    def build_extract_expr(text_expr: str, pattern: str) -> str:
        return (
            f"coalesce(regexp_extract_all({text_expr}, r'{pattern}', 0), array(NULL))"
        )

    body_expr = (
        f"if(file_text RLIKE r'{_LEADING_HEADER_PATTERN}', "
        f"regexp_replace(file_text, r'{_LEADING_HEADER_PATTERN}', ''), NULL)"
    )
    batches_df = files_df.selectExpr(
        "file_name",
        f"posexplode({build_extract_expr(body_expr, _RECORD_BATCH_PATTERN)}) (run, text)",
    )
    repartitioned_df = batches_df.repartition("file_name", "run")
    records_df = repartitioned_df.selectExpr(
        "file_name", f"explode({build_extract_expr('text', _RECORD_PATTERN)}) AS record"
    )
    return _decode_records(records_df)
