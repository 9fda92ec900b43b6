"""Join utilities that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillbook.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. Affects partition balance, never the result.
_SKEW_SAMPLE_FRACTION = 0.01


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a file-backed table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _fits_broadcast(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_file_backed(df: DataFrame) -> bool:
    """Return whether ``df`` is an unfiltered file scan, whose size the optimizer knows."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.child() if plan.nodeName() == "Project" else plan
    ).nodeName() == "LogicalRelation"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined_df.drop(*aliases.values())


def _find_hot_keys(rows: DataFrame, key_hash: str) -> DataFrame:
    """Return the hash and salt bucket count of each key that would fill over half a partition.

    A bucket holds up to about half a partition. There are at most twice as many hot keys as
    shuffle partitions.
    """
    spark = rows.sparkSession
    max_buckets = 2 * spark._jconf.numShufflePartitions()
    counts_df = (
        rows.selectExpr(f"{key_hash} AS key")
        .sample(_SKEW_SAMPLE_FRACTION, 0)
        .groupBy("key")
        .count()
    )
    with_total_df = attach_scalar_columns(
        counts_df, counts_df.selectExpr("sum(count) AS total")
    )
    buckets_df = with_total_df.selectExpr(
        "key AS _hot_key", f"ceil({max_buckets} * count / total) AS _slices"
    )
    return spark.createDataFrame(buckets_df.filter("_slices > 1").toArrow())


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    skew_source_df: DataFrame,
    spread_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides of a join, salting keys that are hot in ``skew_source_df``.

    Each row of ``skewed_df`` gets one salt value. Rows of ``other_df`` are replicated for every
    salt value of their key.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys_df = broadcast(_find_hot_keys(skew_source_df, key_hash))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(hot_keys_df, expr(f"{key_hash} = _hot_key"), "left")
        return joined_df.selectExpr("*", f"{salt_expr} AS {salt_col}").drop(
            "_hot_key", "_slices"
        )

    return (
        add_salt(skewed_df, f"coalesce(pmod({spread_by}, _slices), 0)"),
        add_salt(other_df, "explode(sequence(0, coalesce(_slices, 1) - 1))"),
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    spread_by: str = "spark_partition_id()",
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with few rows per key. Null keys match.

    A table within the broadcast threshold is left for the optimizer to broadcast. Otherwise, hot
    keys are salted using the integer expression ``spread_by``, and only their lookup rows are
    replicated per salt value. Unlike a random salt, this is deterministic across task retries.
    ``skewed_like`` is an optional, cheaper DataFrame to sample for hot keys.
    """
    skew_source_df = rows if skewed_like is None else skewed_like
    if _fits_broadcast(table) or _fits_broadcast(skew_source_df):
        return null_safe_join(rows, table, keys, how)

    # The optimizer assumes an aggregate is as large as its input. Materialize to get its true size.
    table = (
        table
        if is_file_backed(table)
        else materialize(table, estimate_size_bytes(table))
    )
    if _fits_broadcast(table):
        return null_safe_join(rows, table, keys, how)
    salted_df, replicated_df = _salt_hot_keys(
        rows, table, keys, skew_source_df, spread_by, "_slice"
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_slice"], how).drop(
        "_slice"
    )


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_expr: str,
    right_salt_expr: str,
) -> DataFrame:
    """Perform a null-safe inner join where either or both sides may be skewed.

    Unless one side is within the broadcast threshold, each is salted as in ``lookup`` using its
    own integer expression. A task then joins one left salt bucket of a key to one right bucket.
    Both sides are read twice, so they should be materialized or cheap to recompute.
    """
    if _fits_broadcast(left) or _fits_broadcast(right):
        return null_safe_join(left, right, keys, "inner")
    salt_cols = "_left_slice", "_right_slice"
    salted_left, salted_right = _salt_hot_keys(
        left, right, keys, left, left_salt_expr, salt_cols[0]
    )
    salted_right, salted_left = _salt_hot_keys(
        salted_right, salted_left, keys, right, right_salt_expr, salt_cols[1]
    )
    return null_safe_join(salted_left, salted_right, [*keys, *salt_cols], "inner").drop(
        *salt_cols
    )


def attach_scalar_columns(
    rows: DataFrame, scalar_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Append the columns of ``scalar_df``, which has at most one row, to every row.

    It is evaluated once as a scalar subquery, and Spark fails if it has multiple rows. If it is
    empty, ``left`` appends nulls and ``inner`` returns no rows.
    """
    result_df = rows.withColumn("_single", scalar_df.selectExpr("struct(*)").scalar())
    if how == "inner":
        result_df = result_df.filter("_single IS NOT NULL")
    return result_df.selectExpr("*", "inline(array(_single))").drop("_single")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
