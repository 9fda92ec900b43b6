"""Extract the main text of web pages by removing the lines each shares with its nearest page.

Pages on the same host with similar paths are built from the same template. All pages are sorted
by host and path, each is aligned with the nearer of its two neighbours by the longest common
subsequence (LCS) of their lines, and the aligned lines are removed.

Markup covers the cases that diffing cannot. Adverts and menus that vary between pages are removed
if marked as such, and paragraphs of an ``<article>`` are kept even if the neighbour has them.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, islice
from math import isqrt
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract,
    spark_partition_id,
    translate,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.buckets import bucket_count
from tillbook.llm.html_lines import ContentConfidence, read_lines
from tillbook.llm.shards import split_into_shards, total_bytes

_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)[^/?#]*([^?#]*)"
)
_LINES_SCHEMA = (
    "bucket int, key string, own boolean, lines array<string>, standings array<byte>"
)
_MAIN_TEXT_SCHEMA = "text string, paired_url string, n_shared_lines int"
_PAGES_PER_BATCH = 256
# A neighbour sharing more than this fraction of a page's text may be a duplicate, not a sibling.
_DUPLICATE_THRESHOLD = 0.8


def aligned_lines(lines: Sequence[str], other: Sequence[str]) -> set[int]:
    """Return the indices in ``lines`` of one longest common subsequence with ``other``.

    Each column of the dynamic programming table is bit-packed into one integer. To limit memory on
    long pages, columns are checkpointed periodically and the rest are recomputed during traceback.
    """
    common = set(lines) & set(other)
    indices = [i for i, line in enumerate(lines) if line in common]
    other = [line for line in other if line in common]
    all_ones = (1 << len(indices)) - 1
    bits_by_line = defaultdict(list)
    for bit, i in enumerate(indices):
        bits_by_line[lines[i]].append(bit)
    match_mask = lru_cache(1024)(
        lambda line: sum(1 << bit for bit in bits_by_line[line])
    )

    def iter_columns(column: int, start: int, stop: int) -> Iterator[int]:
        for line in other[start:stop]:
            matched = column & match_mask(line)
            column = (column + matched | column - matched) & all_ones
            yield column

    stride = isqrt(len(other)) + 1
    checkpoints = [
        all_ones,
        *islice(iter_columns(all_ones, 0, len(other)), stride - 1, None, stride),
    ]
    aligned, row = set(), len(indices)
    for block in reversed(range(len(checkpoints))):
        start = block * stride
        table = [
            checkpoints[block],
            *iter_columns(checkpoints[block], start, start + stride),
        ]
        for step in reversed(range(len(table) - 1)):
            row_mask = (1 << row) - 1
            if (table[step] & row_mask).bit_count() > (
                table[step + 1] & row_mask
            ).bit_count():
                row = (match_mask(other[start + step]) & row_mask).bit_length() - 1
                aligned.add(indices[row])
    return aligned


def _sort_key() -> Column:
    """Build a string key that sorts by host, then path, then page id."""
    url = make_valid_utf8(trim(coalesce(col("url").cast("string"), lit(""))))
    host, path = (
        regexp_extract(translate(url, "\0", ""), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return concat_ws("\0", F.lower(host), path, col("page_id").cast("string")).alias(
        "key"
    )


def _compute_range_bounds(pages: DataFrame, bucket_bytes: int) -> list[tuple[str, str]]:
    """Return the minimum and maximum key of each bucket. A large host may span several buckets."""
    num_buckets = bucket_count(
        pages.sparkSession, total_bytes(pages, "html"), bucket_bytes
    )
    partitioned = pages.select("key").repartitionByRange(num_buckets, "key")
    bounds = partitioned.groupBy(spark_partition_id()).agg(F.min("key"), F.max("key"))
    return sorted(row[1:] for row in bounds.collect())


def _iter_rows(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[dict]:
    return chain.from_iterable(
        shard.to_pylist() for shard in split_into_shards(batches, column, limit)
    )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _PAGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _route_lines(batches, edges: list[tuple[str, str]]) -> Iterator[dict]:
    """Route each page's lines to its bucket, replicating boundary pages to the adjacent bucket."""
    lower_bounds = [lower for lower, _ in edges]
    for page in _iter_rows(batches, "html", 1 << 20):
        page["lines"], page["standings"] = read_lines(page.pop("html"))
        bucket = bisect_right(lower_bounds, page["key"]) - 1
        yield {**page, "bucket": bucket, "own": True}
        for bound, adjacent_bucket in zip(edges[bucket], (bucket - 1, bucket + 1)):
            if page["key"] == bound and 0 <= adjacent_bucket < len(edges):
                yield {**page, "bucket": adjacent_bucket, "own": False}


def _diff_page(page: dict, neighbours: Iterable[dict]) -> dict:
    lines = page["lines"]
    confidences = page["standings"]
    host, path, *_ = page["key"].split("\0")
    content_indices = [
        i
        for i, confidence in enumerate(confidences)
        if confidence != ContentConfidence.OUTSIDE
    ]
    content_chars = sum(len(lines[i]) for i in content_indices)
    candidates = []
    for other in neighbours:
        other_host, other_path, *_ = other["key"].split("\0")
        if not host or other_host != host or other_path == path:
            continue
        shared = aligned_lines(lines, other["lines"])
        removed = {i for i in shared if confidences[i] == ContentConfidence.UNDECIDED}
        removed_chars = sum(len(lines[i]) for i in removed)
        if removed_chars < content_chars:
            distance = removed_chars > _DUPLICATE_THRESHOLD * content_chars, -len(
                commonprefix([path, other_path])
            )
            candidates.append((distance, other["url"], shared, removed))
    _, url, shared, removed = min(
        candidates, key=lambda c: c[0], default=(None, None, (), ())
    )
    text = " ".join(lines[i] for i in content_indices if i not in removed)
    return {**page, "text": text, "paired_url": url, "n_shared_lines": len(shared)}


def _diff_bucket(batches) -> Iterator[dict]:
    prev_page = page = None
    for next_page in chain(_iter_rows(batches, "lines", 4096), [None]):
        if page and page["own"]:
            yield _diff_page(page, filter(None, (prev_page, next_page)))
        prev_page, page = page, next_page


def _map_pages(pages: DataFrame, transform, extra_ddl: str) -> DataFrame:
    schema = StructType(pages.schema.fields[:2] + StructType.fromDDL(extra_ddl).fields)
    arrow_schema = to_arrow_schema(schema)
    return pages.mapInArrow(
        lambda batches: _to_record_batches(transform(batches), arrow_schema), schema
    )


def extract_main_text(pages: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Map each ``(page_id, url, html)`` to ``(page_id, url, text, paired_url, n_shared_lines)``.

    ``text`` is the remaining blocks joined by spaces, or empty for null HTML. A neighbour is
    treated as the same page and skipped if it has the same path or would remove all the text.
    Pages without a usable neighbour or a URL are extracted from their markup alone, with a null
    ``paired_url``. Other input columns are ignored. Each task gets about ``bucket_bytes`` of HTML.
    """
    html = make_valid_utf8(coalesce(col("html").cast("string"), lit("")))
    keyed = pages.select("page_id", "url", _sort_key(), html.alias("html"))
    bounds = _compute_range_bounds(keyed, bucket_bytes)
    lines = _map_pages(keyed, partial(_route_lines, edges=bounds), _LINES_SCHEMA)
    partitioned = lines.repartitionById(max(len(bounds), 1), col("bucket"))
    sorted_pages = partitioned.sortWithinPartitions("key", xxhash64("lines"))
    return _map_pages(sorted_pages, _diff_bucket, _MAIN_TEXT_SCHEMA)
