"""Exact substring deduplication using a range-partitioned suffix array.

Sampled splitters partition suffixes into buckets by their leading bytes. Each bucket is sorted
with multikey quicksort, and adjacent suffixes are compared to find repeats. Tokens are UTF-8
bytes, and matching always compares the bytes themselves rather than hashes.

Only a sparse set of suffixes is sorted. Each window of ``length`` bytes selects a content-defined
*anchor* (a minimizer), so identical windows select the same one. An anchor's suffix is shuffled
with the text of all windows that selected it. This finds every repeat with about 1 suffix in 85.

Suffixes with skewed keys (very common leading bytes) are salted across several buckets. Those
buckets deduplicate them for a second pass, in which every position is an anchor and the whole
window is the key. A key that still spans buckets is then a single string, and is compared across
those buckets.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillbook.llm import arrays
from tillbook.llm.arrays import (
    HASH_MULTIPLIER,
    unflatten_bytes,
    run_start_mask,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    runs,
)
from tillbook.llm.buckets import (
    MAX_BUCKETS,
    PACKED_RECORDS_SCHEMA,
    RecordType,
    BucketRouter,
    bucket_count,
    hash_to_buckets,
    unpack,
)
from tillbook.llm.shards import SPANS_TYPE, map_shards, split_into_shards, total_bytes
from tillbook.llm.suffix_sort import find_repeat_extents
from tillbook.sources.scratch import materialize

# A segment of the text keyed by ``id`` and ``mark`` (its hash). Confirmed repeats have null bytes.
_SEGMENTS_SCHEMA = "id long, mark long, start long, end long, bytes binary"

_LEAD_BYTES = 32
_SAMPLES_PER_BUCKET = 32
# Batch sizes for scanning windows and copying suffixes.
_WINDOWS_PER_BATCH = 1 << 16
_SUFFIXES_PER_BATCH = 1 << 16
_SHARD_BYTES = 4 << 20


class _WindowLayout(NamedTuple):
    """Layout of a ``length``-byte window with at least ``lead`` bytes at or after its anchor."""

    length: int
    lead: int

    @property
    def reach(self) -> int:
        return self.length - self.lead

    @property
    def record(self) -> RecordType:
        """The record type: six ``_extract_suffixes`` fields, a cross-bucket flag and the bytes."""
        return RecordType("suffix", 7, self.reach + self.length)

    def keys(self, rows: np.ndarray) -> np.ndarray:
        return rows[:, self.reach : self.length].copy().view(f"S{self.lead}").ravel()


def _select_anchors(
    data: np.ndarray, offsets: np.ndarray, layout: _WindowLayout
) -> Iterator[np.ndarray]:
    """Yield blocks of anchors with the start offsets of the first and last window selecting each.

    A window selects the leftmost position within ``layout.reach`` whose next eight bytes have the
    lowest hash.
    """
    last_starts = offsets[1:] - layout.length
    for block_start in range(0, len(data), _WINDOWS_PER_BATCH):
        block_end = block_start + _WINDOWS_PER_BATCH
        range_starts, range_ends = np.clip(
            [offsets[:-1], last_starts + 1], block_start, block_end
        )
        window_starts = concat_ranges(
            range_starts, np.maximum(range_ends - range_starts, 0)
        )
        block = np.pad(data[block_start : block_end + layout.length], (0, 8))
        ngrams = np.ndarray(len(block) - 8, "<u8", block, strides=1)
        minima = ngrams * HASH_MULTIPLIER & ~np.uint64(0xFFFFFFFF) | np.arange(
            len(ngrams), dtype=np.uint64
        )
        width = 1
        while step := min(width, layout.reach + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        minimizers = minima[window_starts - block_start]
        run_starts, run_lengths = runs(run_start_mask(minimizers))
        anchors = (minimizers[run_starts].view(np.int64) & 0xFFFFFFFF) + block_start
        yield np.stack(
            [
                anchors,
                window_starts[run_starts],
                window_starts[run_starts + run_lengths - 1],
            ]
        )


def _rebatch_anchors(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for block in blocks:
        buffer.append(block)
        count += block.shape[1]
        if count >= _SUFFIXES_PER_BATCH:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _extract_suffixes(
    batches, layout: _WindowLayout
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield each anchor's metadata (``id, mark, start, before, after, run_extent``) and byte row.

    Periodic text produces runs of identical rows. Only the first row of a run is kept, and
    ``run_extent`` is the distance in bytes from its anchor to the run's last anchor.
    """
    relative_offsets = np.arange(-layout.reach, layout.length, dtype=np.int32)
    for shard in split_into_shards(batches, "bytes", _SHARD_BYTES):
        data, offsets = flatten_bytes(shard["bytes"])
        ids, text_hashes, segment_starts = (
            shard[name].to_numpy() for name in ("id", "mark", "start")
        )
        contexts = sliding_window_view(
            np.pad(data, (layout.reach, layout.length)), len(relative_offsets)
        )
        for anchors, first, last in _rebatch_anchors(
            _select_anchors(data, offsets, layout)
        ):
            before, after = np.array(
                [anchors - first, last + layout.length - anchors], np.int32
            )
            rows = contexts[anchors]
            rows *= (relative_offsets >= -before[:, None]) & (
                relative_offsets < after[:, None]
            )
            text_indices = arrays.positions_to_rows(offsets, anchors)
            is_run_start = run_start_mask(text_indices, before, after)
            candidates = np.flatnonzero(~is_run_start)
            is_run_start[candidates] = (rows[candidates] != rows[candidates - 1]).any(
                axis=1
            )
            run_starts, run_lengths = runs(is_run_start)
            text_indices = text_indices[run_starts]
            run_extent = anchors[run_starts + run_lengths - 1] - anchors[run_starts]
            starts = (
                segment_starts[text_indices] + first[run_starts] - offsets[text_indices]
            )
            yield [
                ids[text_indices],
                text_hashes[text_indices],
                starts,
                before[run_starts],
                after[run_starts],
                run_extent,
            ], rows[run_starts]


def _sample_keys(
    batches, layout: _WindowLayout, one_in: int
) -> Iterator[pa.RecordBatch]:
    for (ids, text_hashes, starts, *_), rows in _extract_suffixes(batches, layout):
        keys = layout.keys(rows[_position_salt(ids, text_hashes, starts, one_in) == 0])
        sample = unflatten_bytes(keys.tobytes(), np.arange(len(keys) + 1) * layout.lead)
        yield pa.record_batch([sample.cast(pa.binary())], ["key"])


def _position_salt(ids, text_hashes, starts, choices) -> np.ndarray:
    """Return a deterministic salt that spreads identical suffixes by document and position."""
    return hash_to_buckets(
        text_hashes + hash_to_buckets(ids, 1 << 30) * (2 * starts + 1) + starts, choices
    )


def _splitters(
    stretches: DataFrame, layout: _WindowLayout, bucket_suffixes: int
) -> np.ndarray:
    """Return sorted range boundaries for evenly sized buckets. Skewed keys appear repeatedly."""
    expected_suffixes = 2 * total_bytes(stretches, "bytes") / (layout.reach + 2)
    n_buckets = bucket_count(stretches.sparkSession, expected_suffixes, bucket_suffixes)
    one_in = max(int(expected_suffixes / n_buckets / _SAMPLES_PER_BUCKET), 1)
    sample_df = stretches.mapInArrow(
        partial(_sample_keys, layout=layout, one_in=one_in), "key binary"
    )
    ranked_df = (
        materialize(sample_df)
        .orderBy("key")
        .withColumn("n", monotonically_increasing_id() + 1)
    )
    splitters_df = ranked_df.filter(col("n") % _SAMPLES_PER_BUCKET == 0)
    splitters_df = splitters_df.orderBy(xxhash64("n")).limit(MAX_BUCKETS - 1)
    return np.sort(
        np.array([bytes(row.key) for row in splitters_df.collect()], f"S{layout.lead}")
    )


def _partition_suffixes(
    batches, layout: _WindowLayout, splitters: np.ndarray, route: BucketRouter
) -> Iterator[pa.RecordBatch]:
    for metadata, rows in _extract_suffixes(batches, layout):
        keys = layout.keys(rows)
        first_bucket = splitters.searchsorted(keys)
        buckets_per_key = splitters.searchsorted(keys, "right") - first_bucket
        buckets = first_bucket + _position_salt(*metadata[:3], buckets_per_key)
        yield route.pack(layout.record, buckets, [*metadata, buckets_per_key > 1], rows)


def _find_bucket_repeats(batches, layout: _WindowLayout) -> Iterator[pa.RecordBatch]:
    """Yield the segments repeated within a bucket, then those needing a cross-bucket comparison."""
    column_names = ["id", "mark", "start", "end", "bytes"]
    metadata, rows = unpack(list(batches), layout.record)
    ids, text_hashes, starts, before, after, run_extent, is_cross_bucket = metadata
    extents = find_repeat_extents(rows, before, after, *layout)
    left_extent, right_extent = np.where(
        run_extent > 0, [before, after + run_extent], extents
    )
    anchors = starts + before
    repeat_columns = [
        column[right_extent > 0]
        for column in (ids, text_hashes, anchors - left_extent, anchors + right_extent)
    ]
    yield pa.record_batch(
        [*repeat_columns, pa.nulls(len(repeat_columns[0]), pa.binary())], column_names
    )

    pending_rows = np.flatnonzero(is_cross_bucket)
    sizes = (before + after)[pending_rows]
    positions = pending_rows * rows.shape[1] + layout.reach - before[pending_rows]
    flat = memoryview(rows.ravel())
    row_by_segment = {
        bytes(flat[pos : pos + size]): row
        for row, pos, size in zip(pending_rows, positions, sizes)
    }
    distinct_rows = np.fromiter(row_by_segment.values(), np.int64)
    pending_columns = [
        column[distinct_rows]
        for column in (ids, text_hashes, starts, starts + before + after)
    ]
    yield pa.record_batch(
        [*pending_columns, pa.array(list(row_by_segment), pa.binary())], column_names
    )


def _find_repeats_by_suffix_sort(
    stretches: DataFrame, layout: _WindowLayout, bucket_suffixes: int
) -> DataFrame:
    splitters = _splitters(stretches, layout, bucket_suffixes)
    router = BucketRouter(len(splitters) + 1, layout.record)
    partition_fn = partial(
        _partition_suffixes, layout=layout, splitters=splitters, route=router
    )
    bucketed_df = router.deliver(
        stretches.mapInArrow(partition_fn, PACKED_RECORDS_SCHEMA)
    )
    return materialize(
        bucketed_df.mapInArrow(
            partial(_find_bucket_repeats, layout=layout), _SEGMENTS_SCHEMA
        )
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    is_pending = col("bytes").isNotNull()
    sparse_df = _find_repeats_by_suffix_sort(
        texts, _WindowLayout(length, min(_LEAD_BYTES, length)), bucket_suffixes
    )
    if sparse_df.filter(is_pending).isEmpty():
        return sparse_df
    dense_df = _find_repeats_by_suffix_sort(
        sparse_df.filter(is_pending), _WindowLayout(length, length), bucket_suffixes
    )
    # Each bucket emits a string only once, so a window partition has at most one row per bucket.
    buckets_per_string = F.count("*").over(Window.partitionBy("bytes"))
    cross_bucket_df = (
        dense_df.filter(is_pending)
        .withColumn("n", buckets_per_string)
        .filter("n > 1")
        .drop("n")
    )
    return sparse_df.union(dense_df).filter(~is_pending).union(cross_bucket_df)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    data, offsets = flatten_bytes(texts)
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    bounds = (text_starts + bound.to_numpy() for bound in spans.flatten().flatten())
    starts, ends = arrays.merge_spans(*bounds, offsets)
    cumulative_removed = sizes_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    remaining = unflatten_bytes(
        np.delete(data, concat_ranges(starts, ends - starts)),
        offsets - cumulative_removed,
    )
    return [arrays.to_span_lists(starts, ends, offsets), remaining.cast(pa.binary())]


def _row_fingerprint(docs: DataFrame) -> tuple[Column, Column]:
    """Return the join key (document ID, text hash). Rows sharing it have equal text and results."""
    return coalesce(docs["doc_id"].cast("long"), lit(0)), xxhash64(docs["text"])


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, bucket_suffixes: int = 100_000
) -> DataFrame:
    """Add ``removed`` (maximal byte spans of repeated substrings) and ``kept`` (remaining bytes).

    A substring of ``length`` bytes is repeated if it also starts at any other position in the same
    row or another. Every occurrence is removed, including those in duplicate rows. Substrings
    never span rows. ``kept`` is binary because a span boundary can split a multi-byte character.
    ``bucket_suffixes`` is the number of suffixes sorted per task, at about 1.5 kB of memory each.
    """
    if length < 1:
        raise ValueError("length must be positive.")
    row_id, text_hash = _row_fingerprint(docs)
    text_bytes = docs["text"].cast("binary")
    texts = docs.select(row_id, text_hash, lit(0), text_bytes).toDF(
        "id", "mark", "start", "bytes"
    )
    repeats_df = _find_repeated_spans(texts, length, bucket_suffixes).repartition(
        "id", "mark"
    )
    spans_df = repeats_df.groupBy("id", "mark").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    spans_df = spans_df.select(struct("*").alias("removed"))
    join_condition = (row_id == col("removed.id")) & (text_hash == col("removed.mark"))
    joined_df = docs.drop("removed").join(
        spans_df.hint("shuffle_hash"), join_condition, "left"
    )
    outputs = {"removed": SPANS_TYPE, "kept": "binary"}
    return map_shards(
        joined_df, [text_bytes, col("removed.spans")], outputs, _remove_spans
    )
