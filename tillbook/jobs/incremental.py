"""Load deliveries incrementally into the cleaned table, keeping duplicate flags up to date.

Each load is a single atomic write. It contains the batch's lines and a flagged replacement row
for each existing line whose first duplicate is in the batch. The table is append-only.
A manifest tracks the loaded raw files so that only new ones are read, and each load scans only
the invoice month partitions that its lines belong to.
"""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tillbook import schemas
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.periods import in_months, quarter_label
from tillbook.jobs.running import resolve_output_folder
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.portions import aggregate_partitioned, is_small
from tillbook.operators.sieve import might_contain
from tillbook.plans.cleaning import classify, clean_lines, standardize
from tillbook.session import CONCURRENT_WRITER_CONF, where_unset
from tillbook.sources.files import Location
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table, require_columns, spread, table_path
from tillbook.sources.versions import VersionStore
from tillbook.sources.warehouse import Warehouse, open_warehouse, write_version

log = logging.getLogger(__name__)

_MONTH_COLUMN = "invoice_year_month"
_BATCH_FILE = "_batch"
_MANIFEST = "loaded_files"
_STORED_SCHEMA = {
    "src_pos": "bigint",
    **{
        name: sql_type
        for name, sql_type in schemas.TRANSACTIONS.items()
        if name != "raw_row_id"
    },
    "loaded_in": "string",
    "flagged_in": "string",
    "is_replacement": "boolean",
}
# Columns retained during duplicate detection. All other columns are derived from these.
_PASSTHROUGH_COLUMNS = (
    "src_pos",
    *schemas.LINE_COLUMNS,
    "has_customer_id",
    "loaded_in",
)
_LINE_HASH = f"xxhash64({', '.join(schemas.LINE_COLUMNS)})"


def _drop_superseded_rows(df: DataFrame) -> DataFrame:
    superseded_keys = df.filter("is_replacement").selectExpr(
        "src_pos", "false AS is_replacement"
    )
    return df.join(superseded_keys, superseded_keys.columns, "anti").drop(
        "is_replacement"
    )


def _is_duplicate_candidate(new: DataFrame, existing: DataFrame) -> Column:
    """Build a predicate matching every line in a duplicate group that contains a new line.

    May match a few false positives. Shuffles hashes rather than full rows.
    """
    if is_small(new) and is_small(existing):
        return lit(True)

    def find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
        groups = hashes.groupBy("line_hash").agg(
            *to_aliased_columns(repeats="count(*) > 1 AND max(is_new)")
        )
        return groups.filter("repeats").select("line_hash")

    hashes = union_all(
        new.select(*to_aliased_columns(line_hash=_LINE_HASH, is_new="true")),
        existing.select(*to_aliased_columns(line_hash=_LINE_HASH, is_new="false")),
    )
    duplicate_hashes = materialize(
        aggregate_partitioned(hashes, ["line_hash"], find_duplicate_hashes)
    )
    return might_contain(duplicate_hashes, "line_hash", _LINE_HASH)


class IncrementalLinesTable:
    """Incrementally loaded cleaned lines, keyed by ``src_pos`` and partitioned by invoice month."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._loads = VersionStore(
            Location(spark, output) / "loaded_lines", prefix="load="
        )

    def _written(self, months: list[str | None] | None) -> DataFrame:
        paths = [load.path for load in self._loads.finished()]
        reader = self.spark.read.schema(schemas.to_ddl(_STORED_SCHEMA))
        if paths:
            reader = reader.option("basePath", self._loads.folder.uri)
        df = reader.parquet(*paths).select(*_STORED_SCHEMA)
        return df.filter("true" if months is None else in_months(months))

    def read(self, months: list[str | None] | None = None) -> DataFrame:
        """Return the latest version of each line, with the batches that loaded and flagged it."""
        return _drop_superseded_rows(self._written(months))

    def batches(self) -> set[str]:
        """Return the names of the loaded batches."""
        batch_files = (load / _BATCH_FILE for load in self._loads.finished())
        return {batch_file.read_text() for batch_file in batch_files}

    def load(self, raw_lines: DataFrame, batch: str, months: list[str | None]) -> None:
        """Append raw lines, which must be new and have their invoice months in ``months``.

        Duplicates share an invoice date, so only those partitions need scanning. Only lines with a
        duplicate hash are compared column by column; the rest are written without a shuffle.
        """
        key_cols = schemas.LINE_COLUMNS
        existing = self._written(months)
        new = materialize(
            derive(standardize(raw_lines), loaded_in=to_sql_literals(batch)).select(
                *_PASSTHROUGH_COLUMNS
            )
        )
        is_candidate = _is_duplicate_candidate(new, existing)
        existing_candidates = _drop_superseded_rows(
            existing.filter(is_candidate)
        ).select(*_PASSTHROUGH_COLUMNS, "is_duplicate_row")
        new = derive(new, is_replacement="false")
        existing_candidates = derive(existing_candidates, is_replacement="true")
        candidates = materialize(
            union_all(existing_candidates, new.filter(is_candidate))
        )
        key_counts = candidates.groupBy(*key_cols).count()
        duplicate_keys = materialize(
            key_counts.filter("count > 1").selectExpr(*key_cols, "true AS has_copy")
        )
        flagged = lookup(
            candidates.filter("is_duplicate_row IS NOT TRUE"), duplicate_keys, key_cols
        )
        changes = union_all(
            flagged.filter("has_copy OR NOT is_replacement"), new.filter(~is_candidate)
        )
        output_rows = derive(
            classify(changes),
            is_duplicate_row="has_copy IS NOT NULL",
            flagged_in=f"if(has_copy, greatest(loaded_in, {to_sql_literals(batch)}), NULL)",
        ).select(*_STORED_SCHEMA)
        with where_unset(self.spark, CONCURRENT_WRITER_CONF):
            write_version(
                self._loads,
                output_rows,
                [_MONTH_COLUMN],
                lambda _: {_BATCH_FILE: batch},
            )


def _summarize_arrival_quarters(raw_lines: DataFrame) -> list[Row]:
    """Return each arrival quarter's row count, time range and invoice months, oldest first."""
    batches = clean_lines(raw_lines).groupBy(
        *to_aliased_columns(name=quarter_label("received_at"))
    )
    aggregates = to_aliased_columns(
        size="count(*)",
        first="CAST(min(received_at) AS string)",
        last="CAST(max(received_at) AS string)",
        months=f"collect_set(struct({_MONTH_COLUMN})).{_MONTH_COLUMN}",
    )
    return sorted(batches.agg(*aggregates).collect())


def load_new_lines(raw_lines: DataFrame, table: IncrementalLinesTable) -> list[str]:
    """Load new lines in one batch per arrival quarter and return the names of the batches loaded.

    Lines that are already loaded are skipped, so only new lines are appended to an existing batch.
    """
    batches = _summarize_arrival_quarters(spread(raw_lines))
    existing_batches = table.batches()
    loaded_names = []
    total_lines = sum(batch.size for batch in batches)
    for batch in batches:
        time_range = f"TIMESTAMP_NTZ '{batch.first}' AND TIMESTAMP_NTZ '{batch.last}'"
        lines = spread(
            raw_lines.filter(f"received_at BETWEEN {time_range}"),
            share=batch.size / total_lines,
        )
        if batch.name in existing_batches:
            existing_lines = table.read(batch.months).filter(
                f"loaded_in = {to_sql_literals(batch.name)}"
            )
            lines = materialize(lines.join(existing_lines, "src_pos", "anti"))
            if lines.isEmpty():
                continue
        log.info("Loading batch %s", batch.name)
        table.load(lines, batch.name, batch.months)
        loaded_names.append(batch.name)
    return loaded_names


def _load_new_files(
    path: str, table: IncrementalLinesTable, warehouse: Warehouse
) -> None:
    """Load a raw table's new or modified files and update the manifest.

    Only file paths are collected to the driver, which lists them anyway when planning a scan.
    """
    spark = table.spark
    all_files = materialize(spark.read.load(path, "binaryFile").drop("content"))
    new_files = (
        all_files.subtract(warehouse.table(_MANIFEST))
        if _MANIFEST in warehouse
        else all_files
    )
    if paths := [row.path for row in new_files.collect()]:
        read_options = {"basePath": path} if Location(spark, path).is_folder() else {}
        load_new_lines(spark.read.options(**read_options).parquet(*paths), table)
        warehouse.publish(_MANIFEST, all_files)


def incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new deliveries to the cleaned table and flag any existing lines they duplicate."""
    table_name = "invoice_lines"
    require_columns(
        read_table(spark, data_dir, table_name), ["received_at"], table_name
    )
    output = resolve_output_folder(spark, output)
    table = IncrementalLinesTable(spark, output)
    _load_new_files(
        table_path(data_dir, table_name), table, open_warehouse(spark, output)
    )
    return table.read().select(
        *(
            "src_pos",
            "transaction_status",
            _MONTH_COLUMN,
            "completed_sales_amount",
            "cancelled_amount",
        ),
        *("is_duplicate_row", "loaded_in", "flagged_in"),
    )
