"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import exists

from tests.helpers import to_dicts, generated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tillbook.llm import secrets
from tillbook.sources.tables import read_table

ASSIGNMENT_PATTERN = (
    r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def brute_force(text: str | None, group: int = 1) -> list[dict]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        {"kind": kind, "start": match.start(group), "end": match.end(group)}
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


@pytest.fixture(scope="module")
def model(spark):
    docs_df = read_table(spark, generated("sf0.001"), "documents")
    return secrets.train_randomness_model(secrets.build_self_labelled_samples(docs_df))


def test_known_patterns_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["token", "API_key", "to\u212aen", "ſecret", " = ", ":", "'", " ", "🙂"]
    parts += ["AKIA", "A1B2C3", "0f" * 8]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token =abcdefgh",
        "secret:abcdefg",
        "🙂 token=12345678 " * 3000,
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(200)]
    actual = collect_sorted_by_id(secrets.find_secrets(documents(spark, texts)))
    assert [row["secrets"] for row in actual] == list(map(brute_force, texts))


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters,
        string.ascii_uppercase,
        string.ascii_lowercase,
        "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=28))
        for alphabet in alphabets * 25
    ]
    identifiers = (
        """getElementsByClassName AbstractSingletonProxyFactory internationalization
        MAXIMUM_RETRY_ATTEMPTS /usr/local/share/applications quarterly-report-2024-final
        calculate_average_temperature Donaudampfschifffahrtsgesellschaft ------------------------
        XMLHttpRequestUpload""".split()
    )
    actual = collect_sorted_by_id(
        secrets.find_secrets(
            documents(spark, [f"é {t}." for t in keys + identifiers]), model
        )
    )
    expected_spans = [{"kind": "random", "start": 2, "end": 30}]
    assert sum(
        row["secrets"] == expected_spans for row in actual[: len(keys)]
    ) >= 0.95 * len(keys)
    assert [row["text"] for row in actual[len(keys) :] if row["secrets"]] == []


def test_unseen_prose_is_not_flagged_as_random(spark, model):
    docs_df = read_table(spark, generated("sf0.01"), "documents")
    result_df = secrets.find_secrets(docs_df, model)
    assert result_df.filter(
        exists("secrets", lambda span: span["kind"] == "random")
    ).isEmpty()
    assert not uses_python_udf(result_df)


def test_randomness_predictions_follow_training_labels(spark):
    rows = [("ab" * 50, True), ("cd" * 50, False), (None, True), ("ab" * 500, None)]
    samples_df = spark.createDataFrame(rows, "token string, is_random boolean")
    docs_df = documents(spark, ["ab" * 8, "cd" * 8])
    for train_df, expected in ((samples_df, [1, 0]), (samples_df.limit(0), [0, 0])):
        actual = collect_sorted_by_id(
            secrets.find_secrets(docs_df, secrets.train_randomness_model(train_df))
        )
        assert [len(row["secrets"]) for row in actual] == expected


def test_redaction_merges_overlapping_secrets_and_preserves_edge_case_rows(
    spark, model
):
    text = f"🙂 token='xx{'0f' * 16}yy{'1e' * 16}' and AKIA{'Q7' * 8}."
    rows = [(1, text), (1, text), (2, "plain"), (None, None)]
    docs_df = with_conflicting_columns(table(spark, rows), "secrets")
    redacted_df = secrets.redact_secrets(secrets.find_secrets(docs_df, model))
    expected = ["🙂 token='[SECRET]' and [SECRET]."] * 2 + ["plain", None]
    assert [row["text"] for row in collect_sorted_by_id(redacted_df)] == expected
    assert to_dicts(secrets.find_secrets(docs_df.limit(0), model)) == []


def test_redacts_every_secret_in_large_document(spark, model):
    """Redact a list of synthetic checksums mixed with multibyte characters and byte order marks."""
    digests = (hashlib.md5(b"%d" % n).hexdigest() for n in range(100_000))
    text = "".join(f"\ufeffé🙂 {digest}" for digest in digests)
    detected_df = secrets.find_secrets(documents(spark, [text]), model)
    redacted, count = (
        secrets.redact_secrets(detected_df).selectExpr("text", "size(secrets)").first()
    )
    assert count == 100_000 and redacted.split(secrets.MASK) == [
        "\ufeffé🙂 "
    ] * count + [""]


def test_whole_matches_start_at_keyword_and_apply_min_length_to_value(spark):
    texts = [f"🙂 Token = '{'0f' * 16}'", "password = 1234567", None]
    actual = collect_sorted_by_id(
        secrets.find_secrets(documents(spark, texts), whole_matches=True)
    )
    spans = [[tuple(span.values()) for span in row["secrets"]] for row in actual]
    assert spans == [[("assign", 2, 43), ("hex", 11, 43)], [], []]
