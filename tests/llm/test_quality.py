import random
import re
from collections import Counter

import numpy as np

from tests.helpers import to_dicts, generated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tillbook.llm import quality
from tillbook.llm.decision_list import Condition, learn_rules
from tillbook.llm.labelled import held_out
from tillbook.sources.tables import read_table


def brute_force(text: str) -> dict[str, int]:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A\n", "a\r\n", " \n", "#é🙂 ", "|"]
    texts = [*EDGE_CASE_TEXTS, "a " * 5, "a " * 6, prose(20_000, 0)]
    texts += [f"v w x y z {prose(size, 0)} v w x y z" for size in (39, 40)]
    texts += ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    for row in to_dicts(quality.apply_quality_rules(documents(spark, texts), [])):
        expected = brute_force(row["text"] or "")
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] is not row["base_failed"]


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.5)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.02))
    rounded = [
        {(*condition[:2], round(condition.threshold, 1)) for condition in rule}
        for rule in rules
    ]
    assert rounded[:2] == [{("a", ">", 0.8)}, {("b", "<=", 0.3), ("c", ">", 0.5)}]


def test_learned_rules_generalize_to_held_out_documents(spark):
    docs, labels = (
        read_table(spark, generated("sf0.01"), name) for name in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(docs, labels.filter(~held_out()))
    predictions = quality.apply_quality_rules(
        docs.join(labels.filter(held_out()), "doc_id"), rules
    )
    rows = to_dicts(predictions)
    assert sum(row["kept"] == row["quality"] for row in rows) >= 0.95 * len(rows)
    assert any(row["failed_rule"] and not row["base_failed"] for row in rows)
    assert not uses_python_udf(predictions)


def test_reports_first_matching_rule(spark):
    rules = [(Condition("n_words", ">", 20),), (Condition("n_words", ">", 10),)]
    docs = table(spark, [(n, prose(n, 0)) for n in (10, 11, 11, 21)] + [(None, None)])
    actual = collect_sorted_by_id(
        quality.apply_quality_rules(
            with_conflicting_columns(docs, "n_words", "kept"), rules
        )
    )
    expected = [None, "n_words > 10", "n_words > 10", "n_words > 20", None]
    assert [row["failed_rule"] for row in actual] == expected


def test_learns_no_rules_without_usable_labels_or_documents(spark):
    labels = spark.createDataFrame(
        [(0, None), (None, 0), (5, 0)], "doc_id long, quality int"
    )
    docs = documents(spark, [prose(20, 0)])
    assert quality.learn_quality_rules(docs, labels) == []
    assert quality.apply_quality_rules(docs.limit(0), []).isEmpty()
