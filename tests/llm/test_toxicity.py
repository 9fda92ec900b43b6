"""Tests for the toxicity classifier. All insults are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import to_dicts, generated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tillbook.llm.labelled import held_out, sample_labelled_docs
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model
from tillbook.sources.tables import read_table


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    insults = ["nincompoop", "", "", "blockheaded", "", ""]
    texts = [f"{prose(20, n)} {insults[n % 6]} {prose(20, -n)}" for n in range(300)]
    labels_df = make_labels_df(spark, [(n, int(n % 3 == 0)) for n in range(300)])
    return train_toxicity_model(documents(spark, texts), labels_df)


def test_detects_unseen_misspellings_from_shared_subwords(model):
    spellings = [
        "NINCOMPOOP",
        "nincompoooop",
        "n1ncompoop",
        "blokheaded",
        "neighbour",
        "",
    ]
    scores = model.scores(
        pa.array([f"{prose(20, 'new')} {word}" for word in spellings])
    )
    assert list(scores >= 0.5) == [True] * 4 + [False] * 2


def test_model_meets_holdout_recall_and_is_independent_of_partitioning(spark):
    docs_df, labels_df = (
        read_table(spark, generated("sf0.1"), n) for n in ("documents", "labels")
    )
    model = train_toxicity_model(docs_df, labels_df.filter(~held_out()))
    rows = to_dicts(
        score_toxicity(docs_df.join(labels_df.filter(held_out()), "doc_id"), model)
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            np.mean([r["predicted"] == label for r in rows if r["toxic"] == label])
            >= min_recall
        )
    retrained_model = train_toxicity_model(
        docs_df.repartition(3), labels_df.filter(~held_out())
    )
    assert np.allclose(model.vectors, retrained_model.vectors)


def test_edge_case_rows_get_low_scores(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs_df = with_conflicting_columns(table(spark, rows), "score", "predicted")
    scored = to_dicts(score_toxicity(docs_df, model))
    assert len(scored) == len(rows)
    assert all(0 <= row["score"] < 0.5 and row["predicted"] == 0 for row in scored)
    assert 0 < model.scores(pa.array([""]))[0] < 0.5
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None), (None, 1)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, [None, prose(30, 0)])
    model = train_toxicity_model(docs_df, make_labels_df(spark, labels))
    assert [row["predicted"] for row in to_dicts(score_toxicity(docs_df, model))] == [
        0,
        0,
    ]


def test_training_sample_is_deduplicated_and_respects_row_and_byte_limits(spark):
    docs_df = table(spark, [(n % 50, "ten bytes.") for n in range(100)])
    labels_df = make_labels_df(spark, [(n // 2, n % 2) for n in range(200)])
    for max_rows, max_bytes, expected_count in (
        (20, 999, 20),
        (99, 75, 7),
        (99, 999, 50),
    ):
        sample = to_dicts(
            sample_labelled_docs(docs_df, labels_df, "toxic", max_rows, max_bytes)
        )
        assert [row["label"] for row in sample] == [1] * expected_count
