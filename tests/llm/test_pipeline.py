"""End-to-end corpus pipeline tests. The insult and the password are synthetic test data."""

import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    with_conflicting_columns,
)
from tillbook.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a corpus of training documents 0-119 (every third is toxic), followed by test cases."""
    texts = [f"{prose(30, n)} {'' if n % 3 else 'nincompoop'}" for n in range(120)]
    original = prose(200, "original")
    question = prose(15, "question")
    texts += [original, original, f"{original} more", f"{prose(40, 'leak')} {question}"]
    texts += [f"{prose(20, 'key')} password: hunter2hunter2 end", None, ""]
    rows = [
        (n, text, None, "web", text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    tables = {
        "documents": (rows, DOCUMENTS_SCHEMA),
        "labels": (
            [(n, int(n % 3 == 0)) for n in range(120)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(0, question)], "item_id long, text string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_only_the_expected_documents(spark, folder):
    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs = with_conflicting_columns(
        source_df, "score", "spans", "secrets", "component_id"
    )
    remaining_ids = set(range(127))
    dropped_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, folder))
        assert result.dtypes == docs.dtypes
        docs = result
        rows_by_id = {row["doc_id"]: row for row in collect_sorted_by_id(result)}
        dropped_per_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert dropped_per_stage == [set(range(0, 120, 3)), {121, 122}, {123}, set()]
    assert rows_by_id[124]["text"].endswith(" password: [SECRET] end")
    assert (rows_by_id[124]["n_chars"], rows_by_id[124]["secrets"]) == (
        len(rows_by_id[124]["text"]),
        "own",
    )

    encoded = collect_sorted_by_id(corpus_pipeline.encode(spark, docs, folder))
    assert [row["doc_id"] for row in encoded] == sorted(remaining_ids)
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["ids"]) for row in encoded
    )


def test_edge_case_rows_pass_all_stages_and_are_deduplicated_by_id(spark, folder):
    texts = [*EDGE_CASE_TEXTS, prose(60_000, "long")]
    rows = [(-1 - n, text, None, None, None) for n, text in enumerate(texts)]
    rows += [(None, prose(20, "nameless"), None, None, None)] * 2
    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs = source_df.union(
        spark.createDataFrame(rows + rows[:4], DOCUMENTS_SCHEMA).coalesce(1)
    )
    docs = with_conflicting_columns(
        docs, "ids", "starts", "decoded", "predicted", "n_hit"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
    edge_case_df = docs.filter("source IS NULL").select(
        *source_df.columns, "starts", "decoded"
    )
    assert_same_rows(edge_case_df, [(*row, "own", "own") for row in rows])
    assert dict(docs.dtypes)["ids"] == "array<int>"


def test_empty_input_produces_empty_output(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "ids" in result.columns
