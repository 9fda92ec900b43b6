"""Detect files that duplicate lines of an earlier file, regardless of name, format or row order."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.errors import InputError
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.operators.joins import lookup, union_all
from tillbook.plans.cleaning import LINE_DIGEST, standardize
from tillbook.sources.deliveries import has_delivery, read_csv_files, read_workbooks
from tillbook.sources.scratch import materialize

_READERS = {"workbook": ("xlsx", read_workbooks), "csv": ("csv", read_csv_files)}


def _digest_sum(start_byte: int) -> str:
    """Build an order-independent checksum expression that sums 8 bytes of each line's digest."""
    digest_half = (
        f"CAST(conv(hex(substring(line, {start_byte}, 8)), 16, 10) AS decimal(20,0))"
    )
    return f"sum({digest_half} * CAST(copies AS decimal(17,0)))"


def find_resent_files(raw: DataFrame) -> DataFrame:
    """Return one row per file that shares at least one line with an earlier file.

    ``raw`` holds ``file_kind``, ``file_name`` and the raw columns. Files are ordered by name, then
    kind. A file is ``identical`` if an earlier file has the same lines with the same counts, and
    its original is the first such file. Otherwise it is ``covered`` (all lines resent) or
    ``partial``, and its original is the file where most of its resent lines first appeared.
    Files are never compared pairwise.
    """
    group_keys = to_aliased_columns(
        file="struct(file_name, file_kind)", line=LINE_DIGEST
    )
    line_counts = materialize(
        standardize(raw)
        .groupBy(*group_keys)
        .agg(*to_aliased_columns(copies="count(*)"))
    )
    line_origins = line_counts.groupBy("line").agg(
        *to_aliased_columns(origin="min(file)", files="count(*)")
    )
    resent_counts = (
        lookup(line_counts, line_origins.filter("files > 1"), ["line"], "inner")
        .filter("file != origin")
        .groupBy("file", "origin")
        .agg(*to_aliased_columns(lines="sum(copies)"))
        .groupBy("file")
        .agg(
            *to_aliased_columns(
                resent_lines="sum(lines)", origin="min(struct(-lines, origin)).origin"
            )
        )
    )
    fingerprint = f"struct(sum(copies) AS lines, {_digest_sum(1)} AS high, {_digest_sum(9)} AS low)"
    file_fingerprints = line_counts.groupBy("file").agg(
        *to_aliased_columns(content=fingerprint)
    )
    canonical_files = file_fingerprints.groupBy("content").agg(
        *to_aliased_columns(twin="min(file)")
    )
    classified = derive(
        lookup(file_fingerprints, canonical_files, ["content"]).join(
            resent_counts, "file"
        ),
        finding="""CASE WHEN twin != file THEN 'identical'
            WHEN resent_lines = content.lines THEN 'covered' ELSE 'partial' END""",
        original="if(twin != file, twin, origin)",
    )
    return classified.selectExpr(
        *("file.file_kind", "file.file_name", "finding"),
        *("content.lines AS line_count", "resent_lines"),
        *("original.file_kind AS original_kind", "original.file_name AS original_file"),
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered workbooks and CSV files that duplicate lines from another file."""
    decoded = [
        derive(reader(spark, data_dir).decoded, file_kind=to_sql_literals(kind))
        for kind, (suffix, reader) in _READERS.items()
        if has_delivery(spark, data_dir, suffix)
    ]
    if not decoded:
        raise InputError(
            f"Missing input: {data_dir} has neither workbooks nor CSV files"
        )
    raw = union_all(*decoded).filter("reason IS NULL")
    return find_resent_files(raw.select(*schemas.FILE_KEY, *schemas.RAW_COLUMNS))
