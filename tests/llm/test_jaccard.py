import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tillbook.llm import buckets, jaccard
from tillbook.sources.scratch import materialize

RANKS = st.integers(0, 40)


def shingles(text: str | None, n: int = 5) -> frozenset:
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - n + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + n]) for start in starts)


def links(shingle_sets: list[frozenset], percent: int = 80) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def brute_force_components(shingle_sets: list[frozenset]) -> list[int]:
    labels = list(range(len(shingle_sets)))
    for a, b in links(shingle_sets):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts() -> list[str]:
    """Generate texts by mutating earlier ones, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(1), []
    for cluster_id in range(8):
        variants = [words(rng.randint(10, 120), cluster_id)]
        for step in range(25):
            tokens = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(tokens))
                tokens[pos : pos + rng.randint(0, 2)] = words(
                    rng.randint(0, 3), (cluster_id, step)
                )
            variants.append(tokens)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = [
        *make_near_duplicate_texts(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "École x",
        "école x",
        "la " * 9,
    ]
    shingle_sets = list(map(shingles, texts))
    expected = list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            brute_force_components(shingle_sets),
        )
    )
    actual = jaccard.similarity_components(documents(spark, texts), bucket_bytes=20_000)
    assert_same_rows(actual, expected)


def test_similarity_join_finds_all_pairs_with_two_hop_bucketing(spark, monkeypatch):
    monkeypatch.setattr(buckets, "DIRECT_BUCKETS", 4)
    texts = ["a b c d e f", "a b c d", "a b c x", *make_near_duplicate_texts()]
    shingle_sets = [shingles(text, 2) for text in texts]
    pairs, classes = jaccard.similar_pairs(
        documents(spark, texts), 2, 60, bucket_bytes=15_000
    )
    class_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in links(shingle_sets, 60)
        if class_ids[a] == a and class_ids[b] == b
    ]
    assert (0, 1, 0.6) in expected
    assert_same_rows(pairs, expected)
    assert_same_rows(classes, list(enumerate(class_ids)))


def test_large_near_duplicate_cluster_needs_about_one_verification_per_document(
    spark, monkeypatch
):
    base = words(200, "base")
    texts = [
        " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]])
        for n in range(600)
    ]
    pair_counts, original_verify = [], jaccard._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    actual = jaccard.similarity_components(documents(spark, texts), bucket_bytes=30_000)
    assert {component for *_, component in to_tuples(actual)} == {0}
    assert sum(pair_counts) <= 2 * len(texts)


def test_components_match_brute_force_with_auto_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    base = words(48, "base")
    near_duplicates = [
        " ".join([*base[: n % 48], f"edit{n}", *base[n % 48 + 1 :]]) for n in range(250)
    ]
    texts = [
        *make_near_duplicate_texts(),
        *near_duplicates,
        *[prose(30, "copied")] * 250,
    ]
    shingle_sets = list(map(shingles, texts))
    expected = list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            brute_force_components(shingle_sets),
        )
    )
    assert_same_rows(jaccard.similarity_components(documents(session, texts)), expected)


def test_skewed_join_keys_are_spread_across_partitions(unaided):
    ids = unaided.range(20_001)
    shingle_sets = materialize(
        ids.selectExpr("id AS doc_id", "2L AS size", "array(1L, 2L) AS ranks")
    )
    pairs = materialize(
        ids.selectExpr("id AS a", "20000L AS b", "1L AS met").filter("a < b")
    )
    classes = materialize(pairs.selectExpr("a AS doc_id", "b AS class_id"))
    roots = materialize(ids.selectExpr("id AS node", "0L AS root"))
    for result in jaccard._verify(pairs, shingle_sets, 80), jaccard._relabel(
        classes, "class_id", roots
    ):
        partition_sizes = [
            size for _, size in to_tuples(result.groupBy(spark_partition_id()).count())
        ]
        assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 4000


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    text = prose(30, 0)
    rows = [
        (7, text),
        (7, text),
        (9, text.upper().replace("É", "é").replace("SS", "ß")),
    ]
    rows += [
        (None, text),
        (None, None),
        (-(2**63), "a"),
        (-(2**63), "b"),
        (2**63 - 1, "b"),
    ]
    docs = with_conflicting_columns(table(spark, rows), "component_id", "ranks")
    deduplicated = jaccard.keep_one_per_component(docs)
    assert deduplicated.columns == docs.columns
    expected = [(7, text), (None, text), (None, None), (-(2**63), "b")]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_ids_are_deduplicated_once_and_null_ids_stay_evenly_partitioned(spark):
    ids = spark.range(0, 400, numPartitions=4)
    docs = ids.selectExpr(
        "string(id) AS text", "if(id % 2 = 0, id DIV 4, NULL) AS doc_id"
    )
    deduplicated = jaccard.keep_one_per_component(docs)
    assert deduplicated.columns == ["text", "doc_id"]
    assert (
        "Aggregate" not in deduplicated._jdf.queryExecution().optimizedPlan().toString()
    )
    doc_partitions = to_tuples(deduplicated.select("doc_id", spark_partition_id()))
    assert sorted(doc_id for doc_id, _ in doc_partitions if doc_id is not None) == list(
        range(100)
    )
    assert (
        list(
            Counter(
                partition_id
                for doc_id, partition_id in doc_partitions
                if doc_id is None
            ).values()
        )
        == [50] * 4
    )


@given(st.sets(RANKS), st.sets(RANKS), RANKS, st.integers(0, 9))
def test_suffix_filter_only_prunes_pairs_below_min_overlap(
    a, b, matched_rank, min_overlap
):
    overlap = jaccard._overlap(
        np.array(sorted(a)), np.array(sorted(b)), matched_rank, min_overlap
    )
    assert overlap == len(a & b) or overlap == 0 and len(a & b) < min_overlap
