"""Partition sizing for high-cardinality operations, with nearly as many groups as rows.

Partial aggregation does not reduce such data and buffers each task's entire input. The rows are
instead repartitioned first, with a partition count that scales with the row count. The few hot
keys that would cause skew are split out, and only they use map-side partial aggregation.

The map tasks that feed the shuffle also need a size limit: above 200 partitions each one buffers
all of its output, and Spark's default 128 MB split can contain ten million rows.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import estimate_size_bytes, union_all
from tillbook.sources.scratch import materialize

ROWS_PER_TASK = 300_000
# Scan tasks read a multiple of ROWS_PER_TASK, as fewer map tasks give fewer, larger shuffle blocks.
_PARTITIONS_PER_SCAN = 2
# A table below this size fits in one task, so counting or sampling it is not worth a Spark job.
SMALL_BYTES = 8 << 20
# Upper limit on the task count, unless spark.sql.shuffle.partitions is set higher.
_MAX_TASKS = 10_000
# Rows sampled per task to detect hot keys. Affects partition balance, never the result.
_SAMPLE_ROWS_PER_TASK = 200

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def is_small(source_df: DataFrame) -> bool:
    """Return whether a file-backed table is small enough to skip partition tuning."""
    return estimate_size_bytes(source_df) < SMALL_BYTES


def estimate_task_count(
    spark: SparkSession, rows: int, per_task: int | None = None
) -> int:
    """Estimate the number of tasks for a row count, with at least one task per core."""
    target_tasks = math.ceil(rows / (per_task or ROWS_PER_TASK))
    max_tasks = max(_MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(min(target_tasks, max_tasks), spark.sparkContext.defaultParallelism)


class PartitionPlan(NamedTuple):
    """A partition count (None for the session default) and a SQL predicate matching hot keys."""

    tasks: int | None = None
    is_hot: str | None = None

    def by_hash(self, rows: DataFrame, *keys: str) -> DataFrame:
        return (
            rows.repartition(self.tasks, *keys)
            if self.tasks
            else rows.repartition(*keys)
        )

    def by_range(self, rows: DataFrame, *keys: str) -> DataFrame:
        repartition = rows.repartitionByRange
        return repartition(self.tasks, *keys) if self.tasks else repartition(*keys)

    def apply(self, rows: DataFrame, regular: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to rows with hot keys and ``regular`` to the rest, and union the results."""
        if not self.is_hot:
            return regular(rows)
        return union_all(
            regular(rows.filter(f"NOT {self.is_hot}")), hot(rows.filter(self.is_hot))
        )


def plan_partitions(
    source_df: DataFrame, keys: Sequence[str], prepare: Transform = _identity
) -> PartitionPlan:
    """Plan how to partition a file-backed table by ``keys``, which ``prepare`` may derive per row.

    A key is hot if it would fill half a partition, so there are at most about two per partition.
    """
    if is_small(source_df):
        return PartitionPlan()
    row_count = source_df.count()
    tasks = estimate_task_count(source_df.sparkSession, row_count)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_df = prepare(
        source_df.sample(min(1.0, _SAMPLE_ROWS_PER_TASK * tasks / max(row_count, 1)), 0)
    )
    counts_df = sample_df.selectExpr(f"{key_hash} AS key").groupBy("key").count()
    hot_hashes = [
        f"{row.key}L"
        for row in counts_df.filter(f"2 * count > {_SAMPLE_ROWS_PER_TASK}").collect()
    ]
    return PartitionPlan(
        tasks, f"({key_hash} IN ({', '.join(hot_hashes)}))" if hot_hashes else None
    )


def aggregate_partitioned(
    source_df: DataFrame,
    keys: Sequence[str],
    aggregate: Transform,
    prepare: Transform = _identity,
) -> DataFrame:
    """Compute ``aggregate(prepare(source_df))`` with skew-aware partitioning.

    ``aggregate`` must never combine rows with different keys.
    """
    partition_plan = plan_partitions(source_df, keys, prepare)
    prepared_df = prepare(source_df)
    if not partition_plan.tasks:
        return aggregate(prepared_df)
    return partition_plan.apply(
        prepared_df, lambda df: aggregate(partition_plan.by_hash(df, *keys)), aggregate
    )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_shuffle_partitions(
    spark: SparkSession, tasks: int
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count and disable AQE partition coalescing."""
    settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return _override_spark_conf(spark, settings)


def tune_scan_partitions(source_df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale the minimum scan partition count to a file-backed table's row count.

    This also applies to copies written from the table. Parquet row groups are never split.
    """
    if is_small(source_df):
        return nullcontext()
    spark = source_df.sparkSession
    conf_key = "spark.sql.files.minPartitionNum"
    tasks = estimate_task_count(
        spark, source_df.count(), _PARTITIONS_PER_SCAN * ROWS_PER_TASK
    )
    return _override_spark_conf(
        spark, {conf_key: str(max(tasks, int(spark.conf.get(conf_key, None) or 0)))}
    )


def build_partitioned_report(
    source_df: DataFrame, report: Transform, prepare: Transform = _identity
) -> DataFrame:
    """Compute ``report(prepare(source_df))`` with tuned scan partitions. Row order is unspecified.

    File splits are determined at execution time, so reports on large tables are materialized eagerly.
    """
    if is_small(source_df):
        return report(prepare(source_df))
    with tune_scan_partitions(source_df):
        return materialize(report(prepare(source_df)))
