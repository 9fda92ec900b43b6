import base64
import os
from functools import cache
from pathlib import Path

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests.helpers import to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    table,
    with_conflicting_columns,
)
from tillbook.llm import token_counts
from tillbook.llm.segment_tree import SegmentTree
from tillbook.llm.token_counts import (
    EDITS_TYPE,
    TokenCounter,
    apply_edits,
    index_tokens,
)
from tillbook.sources.scratch import materialize


@cache
def counters() -> tuple[tiktoken.Encoding, TokenCounter]:
    raw_ranks = (
        Path(os.environ["TOKENIZER_DIR"]) / token_counts.DEFAULT_RANKS_FILE
    ).read_bytes()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, raw_ranks.splitlines())
    }
    reference_encoding = tiktoken.Encoding(
        "whole",
        pat_str=token_counts.PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return reference_encoding, TokenCounter(raw_ranks)


def count(text: str | None) -> int:
    return len(counters()[0].encode_ordinary(text or ""))


fragments = st.sampled_from([*"a \n'le1.", "the", "  ", "'ll", "'r", "é🙂"])
texts = st.tuples(st.lists(fragments, max_size=30), st.integers(1, 9)).map(
    lambda pair: "".join(pair[0]) * pair[1]
)


@settings(deadline=None, max_examples=500)
@given(
    texts,
    st.lists(st.tuples(st.integers(0, 999), st.integers(0, 60), texts), max_size=8),
)
def test_incremental_token_count_matches_full_encoding(text, edits):
    counter = counters()[1]
    tree = counter.build(text)
    for start, size, replacement in edits:
        start %= len(text) + 1
        expected = text[:start] + replacement + text[start + size :]
        edit = {"start": start, "end": start + size, "replacement": replacement}
        text, _ = counter.edit(tree, text, [edit])
        assert (text, tree.tokens) == (expected, count(expected))
        assert (tree.sums == SegmentTree.over(tree.leaves).sums).all()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(texts, texts, texts), max_size=8), texts)
def test_applies_adjacent_and_distant_edits_in_one_pass(segments, suffix):
    text, expected, edits = "", "", []
    for unchanged, old, new in segments:
        start = len(text) + len(unchanged)
        edits.append({"start": start, "end": start + len(old), "replacement": new})
        text = text + unchanged + old
        expected = expected + unchanged + new
    counter = counters()[1]
    tree = counter.build(text + suffix)
    edited, n_reencoded = counter.edit(tree, text + suffix, edits)
    assert edited == expected + suffix and n_reencoded <= len(edited)
    assert tuple(tree.sums[1]) == (len(edited), count(edited))


def test_persisted_tree_avoids_reencoding_entire_text(spark):
    text = prose(30_000, 0)
    indexed_df = materialize(index_tokens(table(spark, [(1, text)])))
    edited_df = apply_edits(
        indexed_df, expr("array((90000, 90010, ' new words'), (5, 5, 'x'))")
    )
    [row] = to_dicts(apply_edits(edited_df, expr("array((0, 3, ''))")))
    expected = (text[:5] + "x" + text[5:90000] + " new words" + text[90010:])[3:]
    assert (row["text"], row["n_tokens"]) == (expected, count(expected))
    assert 0 < row["n_reencoded"] < 300


def test_handles_null_out_of_range_and_overlapping_edits(spark):
    cases = [
        (None, "abcdef"),
        ([None, (None, 2, "x")], "abcdef"),
        ([(1, 3, None)], "adef"),
        ([(-5, 1, "<"), (50, 60, ">")], "<bcdef>"),
        ([(2, 5, "2"), (1, 4, "1"), (6, 0, "!")], "a12f!"),
    ]
    rows = [(n, "abcdef", edits) for n, (edits, _) in enumerate(cases)]
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string, edits {EDITS_TYPE}"
    )
    unindexed_df = docs_df.withColumn("token_tree", lit(None).cast("binary"))
    actual = collect_sorted_by_id(apply_edits(unindexed_df, col("edits")))
    assert [(r["text"], r["n_tokens"]) for r in actual] == [
        (t, count(t)) for _, t in cases
    ]


def test_counts_tokens_in_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs_df = with_conflicting_columns(table(spark, rows), "n_tokens", "token_tree")
    actual = collect_sorted_by_id(index_tokens(docs_df))
    assert [row["n_tokens"] for row in actual] == [count(text) for _, text in rows]
    assert index_tokens(docs_df.limit(0)).isEmpty()
