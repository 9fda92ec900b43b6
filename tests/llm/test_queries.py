"""Check corpus queries against Python and SQL references, using generated and edge-case texts."""

import zlib
from hashlib import sha256

import duckdb
import pyarrow
import pyarrow.parquet
import pytest

from tests.helpers import assert_same_rows, to_dicts, generated, read_stored_rows
from tests.llm import test_decontamination, test_jaccard, test_quality, test_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, uses_python_udf
from tests.llm.test_pieces import models
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_token_counts import count
from tillbook.llm import queries
from tillbook.statements import build_statement


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    # These are fake credentials for testing.
    text_with_secrets = (
        f"é token = '{'0f' * 20}' and AKIA{'Q7' * 8}, then Zq8xKp2Vw9Lm4Rt7Yb3Nc6Hd"
    )
    source_rows = read_stored_rows(generated("sf0.001"), "documents")
    return [*(row["text"] for row in source_rows), *EDGE_CASE_TEXTS, text_with_secrets]


@pytest.fixture(scope="module")
def folder(texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("documents")
    tables = {
        name: read_stored_rows(generated("sf0.001"), name)
        for name in ("labels", "benchmark")
    }
    tables["documents"] = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
    ]
    for name, rows in tables.items():
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist(rows), path / f"{name}.parquet"
        )
    return str(path)


def assert_matches_expected_and_sql(
    query, spark, data_dir: str, expected: list[tuple]
) -> None:
    """Assert that the query returns ``expected`` and matches its DuckDB SQL in rows and schema."""
    result = query(spark, data_dir).toArrow()
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        sql_result = pyarrow.table(conn.sql(build_statement(query.__name__)))
    assert (result.schema.names, result.schema.types) == (
        sql_result.schema.names,
        sql_result.schema.types,
    )
    assert_same_rows(result, expected)
    assert_same_rows(result, sql_result)


def test_near_duplicate_groups(spark, folder, texts):
    shingle_sets = list(map(test_jaccard.shingles, texts))
    expected = list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            test_jaccard.brute_force_components(shingle_sets),
        )
    )
    assert_matches_expected_and_sql(
        queries.near_duplicate_groups, spark, folder, expected
    )


def test_secret_findings(spark, folder, texts):
    result = queries.secret_findings(spark, folder)
    assert not uses_python_udf(result)
    full_matches = (test_secrets.brute_force(text, group=0) for text in texts)
    for row, spans in zip(collect_sorted_by_id(result), full_matches, strict=True):
        expected_spans = ["{kind}:{start}:{end}".format(**span) for span in spans]
        assert row["base_sha256"] == digest(",".join(expected_spans))
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(","))


def test_tokens_before_and_after_redaction(spark, folder, texts):
    rows = collect_sorted_by_id(
        queries.tokens_before_and_after_redaction(spark, folder)
    )
    assert any(row["n_edits"] for row in rows)
    for row, text in zip(rows, texts, strict=True):
        masked = text
        for span in test_secrets.brute_force(text):
            masked = masked.replace(text[span["start"] : span["end"]], "[SECRET]")
        assert (row["n_tokens"], row["n_tokens_edited"]) == (count(text), count(masked))


def test_benchmark_overlap(spark, folder, texts):
    items = [tuple(row.values()) for row in read_stored_rows(folder, "benchmark")]
    overlaps = (test_decontamination.brute_force(text, items) for text in texts)
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), digest(",".join(item_ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, item_ids) in enumerate(overlaps)
    ]
    assert_matches_expected_and_sql(queries.benchmark_overlap, spark, folder, expected)


def test_quality_verdicts(spark, folder, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.quality_verdicts(spark, folder)),
        texts,
        strict=True,
    ):
        assert test_quality.brute_force(text or "").items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_repeated_bytes(spark, folder, texts):
    contents = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            len(content),
            len(content) - len(deduplicated),
            len(spans),
            digest(deduplicated),
        )
        for doc_id, (content, (spans, deduplicated)) in enumerate(
            zip(contents, brute_force_remove_repeats(contents, 200))
        )
    ]
    assert_matches_expected_and_sql(queries.repeated_bytes, spark, folder, expected)


def test_toxicity_scores(spark, folder, texts):
    rows = to_dicts(queries.toxicity_scores(spark, folder))
    assert len(rows) == len(texts)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)


def test_piece_round_trip(spark, folder, texts):
    reference, _ = models()
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(reference.decode(ids)),
        )
        for doc_id, ids in enumerate(reference.encode([text or "" for text in texts]))
    ]
    assert_same_rows(
        queries.piece_round_trip(spark, folder).drop("n_aligned_bytes"), expected
    )
