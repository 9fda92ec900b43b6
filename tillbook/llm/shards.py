"""Apply vectorized functions to text in size-bounded shards, without a shuffle."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length
from pyspark.sql.types import StructType

from tillbook.llm.arrays import run_start_mask, sizes_to_offsets, runs

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Target text size per shard. Peak memory is tens of times the larger of this and the longest text.
SHARD_BYTES = 2 << 20


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def total_bytes(df: DataFrame, column: str = "text") -> int:
    return df.select(F.sum(octet_length(column))).first()[0] or 0


def split_into_shards(
    batches: Iterable[pa.RecordBatch], column: str | int, shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into shards with about ``shard_bytes`` in ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        for start, size in zip(*runs(run_start_mask(row_offsets // shard_bytes))):
            yield batch.slice(start, size)


def map_shards(
    df: DataFrame,
    inputs: Sequence[Column],
    outputs: Mapping[str, str],
    func: Callable[..., Sequence[pa.Array]],
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add or replace the ``outputs`` columns by calling ``func(*inputs)`` on each shard.

    ``outputs`` maps column names to DDL types. Shards are sized by the first input. All other
    columns pass through by position, so their names do not matter.
    """
    passthrough_columns = df.drop(*outputs).columns
    input_df = df.select(
        *(column.alias(f"_{i}") for i, column in enumerate(inputs)), "*"
    )
    input_df = input_df.drop(*outputs)
    input_df = input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns))))
    added_schema = StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in outputs.items())
    )
    n_inputs = len(inputs)
    schema = StructType(input_df.schema.fields[n_inputs:] + added_schema.fields)
    names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in split_into_shards(batches, 0, shard_bytes):
            columns = shard.columns
            yield pa.record_batch(
                [*columns[n_inputs:], *func(*columns[:n_inputs])], names
            )

    return input_df.mapInArrow(process_partition, schema).toDF(
        *passthrough_columns, *outputs
    )
