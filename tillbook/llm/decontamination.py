"""Find and remove benchmark passages in training documents, using one FM-index per shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A phrase
is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. The corpus
is never shuffled: each task indexes its own shards and searches them for a block of phrases.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    expr,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    positions_to_rows,
    concat_ranges,
    to_span_lists,
)
from tillbook.llm.expressions import between
from tillbook.llm.fm_index import FMIndex
from tillbook.llm.shards import (
    SHARD_BYTES,
    SPANS_TYPE,
    map_shards,
    total_bytes,
    sanitize_text,
)
from tillbook.llm.words import NON_ALPHANUMERIC, Words, split_words
from tillbook.sources.scratch import materialize

# Separator symbol for the end of a document or a run of words outside the benchmark vocabulary.
_GAP = 1


class _Phrases(NamedTuple):
    """Phrase ``i`` is the ``lengths[i]`` symbols before ``ends[i]``, from item ``items[i]``."""

    vocabulary: pa.Array
    symbols: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _build_phrases(items: pa.Table, window: int) -> _Phrases:
    words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    sizes = np.diff(words.offsets)
    lengths = np.minimum(sizes, window)
    counts = np.maximum(sizes - window + 1, sizes > 0)
    return _Phrases(
        words.vocabulary,
        words.codes + _GAP + 1,
        concat_ranges(words.offsets[:-1] + lengths, counts),
        np.repeat(lengths, counts),
        np.repeat(np.arange(len(sizes)), counts),
        items["item_id"].combine_chunks(),
    )


def _iter_phrase_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_Phrases]:
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = max(math.ceil(total_bytes(items) / block_bytes), 1)
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        yield _build_phrases(block_items.toArrow(), window)


def _build_index(words: Words, vocabulary: pa.Array) -> tuple[FMIndex, np.ndarray]:
    """Return a shard's FM-index over the benchmark vocabulary and each position's word index."""
    code_to_symbol = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy() + _GAP + 1
    )
    symbols = np.insert(code_to_symbol[words.codes], words.offsets[1:], _GAP)
    word_indices = np.insert(np.arange(len(words.codes)), words.offsets[1:], 0)
    keep_mask = symbols != _GAP
    keep_mask[1:] |= symbols[:-1] != _GAP
    return (
        FMIndex(symbols[keep_mask], len(vocabulary) + _GAP + 1),
        word_indices[keep_mask],
    )


def _find_occurrences(words: Words, phrases: _Phrases):
    """Return the word spans of all phrase matches and their distinct ``(document, item)`` pairs."""
    index, word_indices = _build_index(words, phrases.vocabulary)
    low, high = index.search(phrases.symbols, phrases.ends, phrases.lengths)
    # Duplicate phrases share a row range and length, so locate each once for all of its items.
    hits = np.unique(
        np.stack([low, high, phrases.lengths, phrases.items])[:, low < high], axis=1
    )
    (low, high, lengths), first_hit, item_counts = np.unique(
        hits[:3], axis=1, return_index=True, return_counts=True
    )
    phrase_ids = np.repeat(np.arange(len(low)), high - low)
    starts = word_indices[index.locate(concat_ranges(low, high - low))]
    doc_rows, matched_ids = np.unique(
        [positions_to_rows(words.offsets, starts), phrase_ids], axis=1
    )
    doc_items = [
        np.repeat(doc_rows, item_counts[matched_ids]),
        hits[3][concat_ranges(first_hit[matched_ids], item_counts[matched_ids])],
    ]
    return starts, starts + lengths[phrase_ids], np.unique(doc_items, axis=1)


def _word_spans(words: Words, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-document lists of byte spans to flat word spans."""
    doc_offsets = np.repeat(words.byte_offsets[:-1], spans.value_lengths().to_numpy())
    starts, ends = (
        doc_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    return np.searchsorted(words.byte_starts, starts), np.searchsorted(
        words.byte_starts, ends
    )


def _search_shard(
    texts: pa.Array, earlier: pa.Array, phrases: _Phrases
) -> list[pa.Array]:
    words = split_words(texts, NON_ALPHANUMERIC)
    *new_spans, (doc_rows, items) = _find_occurrences(words, phrases)
    starts, ends = merge_spans(
        *np.hstack([new_spans, _word_spans(words, earlier)]), words.offsets
    )
    return [
        pa.array(np.diff(words.offsets)),
        pa.array(
            np.diff(
                sizes_to_offsets(ends - starts)[np.searchsorted(starts, words.offsets)]
            )
        ),
        to_span_lists(
            words.byte_starts[starts], words.byte_ends[ends - 1], words.byte_offsets
        ),
        to_list_array(
            np.searchsorted(doc_rows, np.arange(len(texts) + 1)),
            phrases.item_ids.take(items),
        ),
    ]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 8 << 20,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against phrases of ``benchmark (item_id, text)``.

    ``n_words`` counts a document's words and ``n_hit`` those inside a match. ``spans`` are the
    merged runs of matched words, as UTF-8 byte offsets. ``item_ids`` lists the matched items as
    sorted strings. Items with a null id match but are not listed; items without words are ignored.

    Only about ``block_bytes`` of the benchmark are sent to the tasks at a time. A larger benchmark
    takes one pass over the corpus per block and gives the same result.
    """
    outputs = {
        "n_words": "long",
        "n_hit": "long",
        "spans": SPANS_TYPE,
        "_items": "array<string>",
    }
    annotated = docs.withColumns(
        {"spans": array().cast(SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for block, phrases in enumerate(
        _iter_phrase_blocks(benchmark, window, block_bytes)
    ):
        search = partial(_search_shard, phrases=phrases)
        previous = materialize(annotated) if block else annotated
        annotated = map_shards(
            previous, [sanitize_text(), col("spans")], outputs, search, shard_bytes
        )
        item_ids = expr("sort_array(array_compact(array_union(item_ids, _items)))")
        annotated = annotated.withColumn("item_ids", item_ids).drop("_items")
    return annotated


def remove_passages(docs: DataFrame) -> DataFrame:
    """Remove the ``spans`` reported by ``find_benchmark_passages`` from ``text``."""
    segments = between(sanitize_text().cast("binary"), col("spans"))
    cleaned = array_join(segments.cast("array<string>"), "")
    return docs.withColumn(
        "text", when(size("spans") > 0, cleaned).otherwise(col("text"))
    )
