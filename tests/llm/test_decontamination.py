import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tillbook.llm.decontamination import remove_passages, find_benchmark_passages
from tillbook.llm.fm_index import FMIndex


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split(item)
        size = min(len(item), 10)
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1) if item
        }
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 500, "shard_bytes": 2000}])
def test_hits_match_brute_force_regardless_of_block_and_shard_size(spark, limits):
    rng = random.Random(0)
    items = [(n, prose(size, n)) for n, size in enumerate([30, 25, 10, 9, 3, 1, 40])]
    items += [
        (10, items[0][1]),
        (10, items[0][1]),
        (11, None),
        (12, "?!"),
        (None, "la " * 12),
    ]
    texts = [*EDGE_CASE_TEXTS, " ".join(words(30, 0)[:5]), " ".join(words(30, 0)[5:12])]
    for n in range(60):
        passage_words = rng.choice(items[:7])[1].split()[rng.randrange(3) :][
            : rng.randint(8, 14)
        ]
        passage = rng.choice([" ", ", ", "\n-"]).join(passage_words)
        texts.append(f"{prose(n % 7, -n)} {passage.title()}. {passage * (n % 2)}")
    docs = documents(spark, texts)
    actual = collect_sorted_by_id(
        find_benchmark_passages(docs, benchmark(spark, items), **limits)
    )
    expected = [brute_force(text, items) for text in texts]
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"]) for row in actual
    ] == expected


def test_overlapping_spans_are_merged_and_removed(spark):
    docs = documents(spark, ["É, one two; THREE! keep one two.", "untouched", None])
    scanned = find_benchmark_passages(
        docs, benchmark(spark, [(1, "one two three")]), window=2
    )
    assert [row["text"] for row in collect_sorted_by_id(remove_passages(scanned))] == [
        "É, ! keep .",
        "untouched",
        None,
    ]


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        table(spark, [(None, "a b"), (1, "a b"), (1, "a b")]), "spans", "n_hit"
    )
    rows = to_dicts(find_benchmark_passages(docs, benchmark(spark, [(1, "b")])))
    assert [(row["n_hit"], row["a.b"]) for row in rows] == [(1, "own")] * 3
    assert (
        find_benchmark_passages(docs, benchmark(spark, [])).filter("n_hit = 0").count()
        == 3
    )
    assert find_benchmark_passages(
        docs.limit(0), benchmark(spark, [(1, "b")])
    ).isEmpty()


symbols = st.lists(st.integers(1, 3), max_size=200)


@given(symbols, symbols.filter(len).map(lambda pattern: pattern[:4]))
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FMIndex(np.array(text, int), 4)
    size = np.array([len(pattern)])
    [low], [high] = index.search(np.array(pattern), size, size)
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected
