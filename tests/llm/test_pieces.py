import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.helpers import to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    table,
    with_conflicting_columns,
)
from tillbook.errors import InputError
from tillbook.llm.pieces import DEFAULT_MODEL, PieceModel, decode_pieces, encode_pieces


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


@cache
def models(rules: str | None = None, squeezes: bool = False):
    """Load the default model in SentencePiece and our encoder, optionally with a new normalizer."""
    model_proto = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()
    if rules:
        normalizer_spec = SentencePieceNormalizer(
            rule_name=rules,
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=squeezes,
        ).serialized_normalizer_spec()
        model_proto += b"\x1a" + encode_varint(len(normalizer_spec)) + normalizer_spec
    return SentencePieceProcessor(model_proto=model_proto), PieceModel(model_proto)


edge_case_texts = st.text(st.sampled_from("ab  E\n\t\x01▁ﬁ½ｶﾞ̣́é　​🙂중가"))


@pytest.mark.parametrize("kind", [(), ("nfkc", False), ("nmt_nfkc_cf", True)])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=4))
def test_ids_match_sentencepiece_and_spans_cover_source_contiguously(kind, texts):
    reference, model = models(*kind)
    ids, starts, ends = (column.to_pylist() for column in model.encode(pa.array(texts)))
    assert ids == reference.encode(texts, num_threads=1)
    for text, token_starts, token_ends in zip(texts, starts, ends):
        assert token_starts[1:] == token_ends[:-1] and token_starts == sorted(
            token_starts
        )
        substrings = [
            text.encode()[start:end].decode()
            for start, end in zip(token_starts, token_ends)
        ]
        assert "".join(substrings) in text if kind else "".join(substrings) == text


def test_token_offsets_refer_to_text_before_normalization():
    reference, model = models("nmt_nfkc_cf", True)
    text = "  ＴＨＥ 　ﬁrst CAFÉ "
    [ids], [starts], [ends] = (
        column.to_pylist() for column in model.encode(pa.array([text]))
    )
    substrings = [text.encode()[start:end].decode() for start, end in zip(starts, ends)]
    assert reference.id_to_piece(ids) == ["▁the", "▁first", "▁café"]
    assert substrings == ["ＴＨＥ", " 　ﬁrst", " CAFÉ"]


def test_edge_case_rows_encode_and_decode_like_sentencepiece(spark):
    reference, _ = models()
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(40_000, 0)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(table(spark, rows), "ids", "decoded")
    actual = to_dicts(encode_pieces(docs, decode=True))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["ids"] == reference.encode(row["text"] or "")
        assert row["decoded"] == reference.decode(row["ids"])
    assert encode_pieces(docs.limit(0)).isEmpty()


def test_decoding_skips_invalid_token_ids(spark):
    the_id, cat_id = models()[0].encode("the cat")
    rows = [(0, [the_id, None, -1, cat_id, 10**6]), (1, None), (2, [])]
    decoded = decode_pieces(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    assert [row["decoded"] for row in collect_sorted_by_id(decoded)] == [
        "the cat",
        "",
        "",
    ]


def test_missing_model_error_includes_file_name(spark, tmp_path):
    with pytest.raises(InputError, match="absent.model"):
        encode_pieces(table(spark, []), str(tmp_path / "absent.model"))
