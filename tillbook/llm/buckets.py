"""Shuffle many small records as compressed payloads, one per shard and destination.

A row per n-gram or suffix would use more space for row headers than for data. Spark still handles
partitioning, data transfer and fault recovery; each bucket becomes one task.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tillbook.llm.arrays import HASH_MULTIPLIER, run_start_mask, runs

PACKED_RECORDS_SCHEMA = "bucket int, kind string, records int, payload binary"

# Limits per-bucket state, such as splitters. Once this cap is reached, bucket size grows instead.
MAX_BUCKETS = 1 << 18
# Limit for a single-stage shuffle. Above it, a shard would have only a few records per bucket.
DIRECT_BUCKETS = 1 << 13


class RecordType(NamedTuple):
    """A record layout: ``numbers`` 64-bit integers followed by ``width`` bytes of content."""

    name: str
    numbers: int
    width: int = 0


def bucket_count(spark: SparkSession, total: float, per_bucket: int) -> int:
    """Return the buckets needed, clamped between the shuffle partition count and ``MAX_BUCKETS``."""
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(math.ceil(total / per_bucket), min_buckets), MAX_BUCKETS)


def hash_to_buckets(values: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash each 64-bit value to a bucket, uniformly and deterministically."""
    return (values.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(32)).view(
        np.int64
    ) * num_buckets >> 32


def _pack(
    kind: RecordType,
    bucket_ids: np.ndarray,
    numbers: Sequence[np.ndarray],
    content: np.ndarray,
):
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, sizes = runs(run_start_mask(bucket_ids[order]))
    values = np.stack([column[order] for column in numbers], dtype=np.int64)
    deltas = np.diff(values, prepend=0)
    deltas[:, starts] = values[:, starts]
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = []
    for start, end in zip(starts, starts + sizes):
        content_bytes = content[order[start:end]].tobytes() if kind.width else b""
        payloads.append(compress(deltas[:, start:end].tobytes() + content_bytes))
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids[order[starts]], pa.int32()),
            "kind": pa.repeat(kind.name, len(starts)),
            "records": pa.array(sizes, pa.int32()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack(
    batches: Sequence[pa.RecordBatch], kind: RecordType
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a bucket's records of the given type into integer columns and content rows."""
    payloads = [
        (record_count.as_py(), payload.as_buffer())
        for batch in batches
        for name, record_count, payload in zip(*batch.columns[1:])
        if name.as_py() == kind.name
    ]
    total = sum(record_count for record_count, _ in payloads)
    numbers = np.empty((kind.numbers, total), np.int64)
    content = np.empty((total, kind.width), np.uint8)
    decompress = zstandard.ZstdDecompressor().decompress
    end = 0
    for record_count, payload in payloads:
        raw = np.frombuffer(decompress(payload), np.uint8)
        start = end
        end = end + record_count
        deltas, content_bytes = np.split(raw, [8 * kind.numbers * record_count])
        numbers[:, start:end] = (
            deltas.view(np.int64).reshape(kind.numbers, -1).cumsum(1)
        )
        content[start:end] = content_bytes.reshape(record_count, kind.width)
    return numbers, content


class BucketRouter:
    """Routes records of the given types to their buckets.

    Large bucket counts use a two-stage shuffle: first to a task in the bucket's group, which
    repacks its input, then to the bucket. This keeps payloads and shuffle blocks large at any scale.
    """

    def __init__(self, num_buckets: int, *kinds: RecordType):
        self.buckets, self.kinds = num_buckets, kinds
        self.group = math.isqrt(num_buckets) if num_buckets > DIRECT_BUCKETS else 0

    def pack(
        self,
        kind: RecordType,
        bucket_ids: np.ndarray,
        numbers: Sequence[np.ndarray],
        content: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Pack records by destination into rows of ``PACKED_RECORDS_SCHEMA``."""
        if self.group:
            bucket_ids, numbers = bucket_ids - bucket_ids % self.group, [
                bucket_ids,
                *numbers,
            ]
        return _pack(kind, bucket_ids, numbers, content)

    def _regroup(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        for kind in self.kinds:
            (bucket_ids, *numbers), content = unpack(
                batches, kind._replace(numbers=kind.numbers + 1)
            )
            yield _pack(kind, bucket_ids, numbers, content)

    def deliver(self, packed_df: DataFrame) -> DataFrame:
        """Shuffle packed records into one partition per bucket."""
        if self.group:
            # Derive the target task from the source partition id so retries route identically.
            task_id = col("bucket") + spark_partition_id() % self.group
            num_tasks = math.ceil(self.buckets / self.group) * self.group
            routed_df = packed_df.withColumn("bucket", task_id).repartitionById(
                num_tasks, col("bucket")
            )
            packed_df = routed_df.mapInArrow(self._regroup, PACKED_RECORDS_SCHEMA)
        return packed_df.repartitionById(self.buckets, col("bucket"))
