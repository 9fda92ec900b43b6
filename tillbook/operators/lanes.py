"""Row numbers and duplicate counts for tables in which each row has a unique 64-bit position.

A single window function could compute either, but would put an unbounded number of rows into one
task. Positions are used to bound the work instead: a *block* is a range of 2**16 consecutive
positions, and blocks are hashed into 2**20 *salt buckets* (``_lane``). Row numbering leaves the
data partitioned by salt bucket, so a subsequent duplicate count reuses its shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive
from tillbook.operators.portions import PartitionPlan

BLOCK_BITS = 16
SPAN_BITS = 24
NUM_SALT_BUCKETS = 1 << 20


def _block_id(position_col: str) -> str:
    return f"shiftright({position_col}, {BLOCK_BITS})"


def _block_salt(block_expr: str) -> str:
    return f"pmod(xxhash64({block_expr}), {NUM_SALT_BUCKETS})"


def position_salt(position_col: str) -> str:
    """Build a salt expression that colocates adjacent rows and splits keys spanning many blocks."""
    return _block_salt(_block_id(position_col))


def _compute_block_offsets(df: DataFrame) -> DataFrame:
    """Compute each block's offset, the row count of all preceding blocks, as ``_step``.

    The prefix sum runs across spans of 2**24 blocks and then within each span. There are at most
    2**24 spans, so both windows are bounded by that size for any distribution of positions.
    """
    block_counts_df = derive(
        df.groupBy("_block").count(), _span=f"shiftright(_block, {SPAN_BITS})"
    )
    span_offsets_df = (
        block_counts_df.groupBy("_span")
        .sum("count")
        .toDF("_span", "count")
        .selectExpr("_span", "sum(count) OVER (ORDER BY _span) - count AS count")
    )
    return (
        block_counts_df.unionByName(span_offsets_df, allowMissingColumns=True)
        .selectExpr(
            "_block",
            "sum(count) OVER (PARTITION BY _span ORDER BY _block) - count AS _step",
        )
        .filter("_block IS NOT NULL")
    )


def add_row_numbers(
    df: DataFrame,
    position_col: str,
    output_col: str,
    partition_plan: PartitionPlan = PartitionPlan(),
    positions_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from 1, ordered by ``position_col``.

    An offset row holding the count of all preceding rows is prepended to each block, so a running
    sum within the block gives the global row number without a join or broadcast.
    ``positions_df`` is an optional, cheaper DataFrame with the same positions, used for the offsets.
    """
    blocked_df = derive(df, _block=_block_id(position_col), _step="1L")
    block_ids_df = derive(
        df if positions_df is None else positions_df, _block=_block_id(position_col)
    )
    with_offsets_df = blocked_df.unionByName(
        _compute_block_offsets(block_ids_df), allowMissingColumns=True
    )
    block_window = (
        f"PARTITION BY _lane, _block ORDER BY {position_col} ROWS UNBOUNDED PRECEDING"
    )
    return (
        partition_plan.by_hash(
            derive(with_offsets_df, _lane=_block_salt("_block")), "_lane"
        )
        .selectExpr("*", f"sum(_step) OVER ({block_window}) AS {output_col}")
        .filter(f"{position_col} IS NOT NULL")
        .drop("_block", "_step")
    )


def _count_duplicates_salted(
    df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Compute ``count_duplicates`` with salting, to support groups of any size.

    Duplicates are counted within each salt bucket, and only the first row per bucket takes part in
    the global sum. Even a heavily skewed group thus sends just one row per bucket to that task.
    The hash only speeds up sorting; equality is checked on the columns themselves. The last shuffle
    propagates the total back to each bucket's rows and is optimized away if ``copies`` is unused.
    """
    group_keys_sql = ", ".join(columns)
    if "_lane" not in df.columns:
        df = derive(df, _lane=_block_salt(_block_id(position_col)))
    bucket_window = f"OVER (PARTITION BY _hash, _lane, {group_keys_sql})"
    partial_counts_df = derive(
        derive(df, _hash=f"xxhash64({group_keys_sql})"),
        _first=f"min({position_col}) {bucket_window}",
        _in_lane=f"count(*) {bucket_window}",
    )
    merged_counts_df = derive(
        derive(
            partial_counts_df, _stays_in=f"if({position_col} = _first, NULL, _lane)"
        ),
        _met=f"sum(_in_lane) OVER (PARTITION BY _hash, _stays_in, {group_keys_sql})",
    )
    return derive(
        merged_counts_df,
        has_copy="coalesce(_met > 1, false)",
        copies="max(if(_stays_in IS NULL, _met, NULL)) OVER (PARTITION BY _first)",
    ).drop("_lane", "_hash", "_first", "_in_lane", "_stays_in", "_met")


def count_duplicates(
    df: DataFrame,
    columns: Sequence[str],
    position_col: str,
    partition_plan: PartitionPlan | None = None,
    range_col: str | None = None,
) -> DataFrame:
    """Add ``copies``, the number of rows with equal ``columns`` (null-safe), and ``has_copy``.

    Given a ``partition_plan`` for those columns, only hot groups are salted and every other group
    is counted in a single task. If ``range_col`` names one of the columns, the unsalted rows are
    range-partitioned by it.
    """
    if partition_plan is None:
        return _count_duplicates_salted(df, columns, position_col)
    partition_keys = [range_col, "_hash"] if range_col else ["_hash"]
    repartition = partition_plan.by_range if range_col else partition_plan.by_hash
    group_keys_sql = ", ".join(dict.fromkeys([*partition_keys, *columns]))

    def count_unsalted(regular_df: DataFrame) -> DataFrame:
        partitioned_df = repartition(
            derive(regular_df.drop("_lane"), _hash=f"hash({', '.join(columns)})"),
            *partition_keys,
        )
        counts_df = derive(
            partitioned_df, copies=f"count(*) OVER (PARTITION BY {group_keys_sql})"
        )
        return derive(counts_df, has_copy="copies > 1").drop("_hash")

    return partition_plan.apply(
        df,
        count_unsalted,
        lambda hot_df: _count_duplicates_salted(hot_df, columns, position_col),
    )
