import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tillbook.llm import buckets, repeats
from tillbook.llm.suffix_sort import PackedStrings


def brute_force_remove_repeats(texts: list[bytes], length: int):
    """Yield the removed spans and remaining bytes of each text by counting every sliding window."""
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), mask.item)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield spans, np.frombuffer(text, np.uint8)[~mask].tobytes()


def assert_matches_brute_force(result_df, length: int) -> None:
    rows = to_dicts(result_df)
    expected = brute_force_remove_repeats(
        [(row["text"] or "").encode() for row in rows], length
    )
    assert [(row["removed"], row["kept"]) for row in rows] == list(expected)


def test_removes_repeats_near_min_length_and_in_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * 200,
        "z" * 201,
        prose(15_000, "long") + prose(90, "long"),
    ]
    for size in (199, 200, 201, 700):
        passage = prose(400, size).encode("ascii", "ignore")[:size].decode()
        texts += [
            f"{prose(50, (size, n))}{n}{passage}{n}{prose(n, n)}" for n in range(2)
        ]
    full_text = prose(45, "halves")
    texts += [full_text, full_text[:150], full_text[150:]]
    result_df = repeats.remove_repeated_substrings(documents(spark, texts))
    assert result_df.count() == len(texts)
    assert_matches_brute_force(result_df, 200)


@pytest.mark.parametrize("length, direct_buckets", [(6, 1000), (45, 1000), (40, 3)])
def test_randomly_concatenated_fragments_match_brute_force(
    spark, monkeypatch, length, direct_buckets
):
    monkeypatch.setattr(buckets, "DIRECT_BUCKETS", direct_buckets)
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("abc\0é", k=rng.randint(1, length))) for _ in range(25)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(80)]
    result_df = repeats.remove_repeated_substrings(
        documents(spark, texts), length, bucket_suffixes=200
    )
    assert_matches_brute_force(result_df, length)


def test_skewed_passage_is_split_and_compared_across_buckets(spark, monkeypatch):
    rng = random.Random(0)
    hot_passage = "this opening is in every text, 38 long"
    texts = [
        rng.choice("ab") + hot_passage + chr(rng.randrange(0x100, 0x500))
        for _ in range(700)
    ]
    splitters, original = [], repeats._splitters
    monkeypatch.setattr(
        repeats,
        "_splitters",
        lambda *args: splitters.append(original(*args)) or splitters[-1],
    )
    assert_matches_brute_force(
        repeats.remove_repeated_substrings(documents(spark, texts), 41, 100), 41
    )
    assert len(splitters) == 2 and max(Counter(splitters[0]).values()) > 2


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    a, b, c = (prose(60, seed) for seed in "abc")
    rows = [
        (1, a),
        (1, a),
        (2, b),
        (2, c),
        (None, c),
        (None, None),
        (0, prose(60, "d")),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "id", "mark", "spans", "removed", "kept"
    )
    result_df = repeats.remove_repeated_substrings(docs_df)
    assert [row["spans"] for row in to_dicts(result_df)] == ["own"] * len(rows)
    assert_matches_brute_force(result_df, 200)
    assert repeats.remove_repeated_substrings(docs_df.limit(0)).isEmpty()


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=19).map(bytes), max_size=40
    )
)
def test_multikey_quicksort_matches_lexicographic_byte_order(strings):
    padded = b"".join(string.ljust(19, b"\0") for string in strings)
    rows = np.frombuffer(padded, np.uint8).reshape(-1, 19)
    order = PackedStrings(rows, np.array(list(map(len, strings)), int)).order()
    assert [strings[i] for i in order] == sorted(strings)
