"""SentencePiece encoding with byte offsets into the original text, and decoding.

Normalisation is done here so that each normalised byte can be aligned to its source offset. The
sentencepiece library tokenises each distinct word once per shard, and the alignment maps the
pieces back to the source. The token IDs match those the library produces for the whole text.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from tillbook.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    to_bytes_list,
    concat_ranges,
)
from tillbook.llm.charmap import SPACE, SPACE_MARK, Aligned, Normaliser
from tillbook.llm.shards import map_shards, sanitize_text
from tillbook.llm.vocabularies import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

# Protobuf field numbers of the model's normaliser spec and of the settings within it.
_NORMALISER_FIELD = 3
_CHARMAP, _OPENS_WITH_SPACE, _SQUEEZES_SPACES = 2, 3, 4
# A normaliser spec with all three settings disabled. Append it to a model to override its spec.
_NORMALISER_OFF = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs. Supports only varint and length-delimited fields."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        tag, value = read_varint(), read_varint()
        if tag & 7:
            pos, value = pos + value, message[pos : pos + value]
        yield tag >> 3, value


class PieceModel:
    """A SentencePiece model with byte fallback whose pieces are split on whitespace."""

    def __init__(self, model: bytes):
        self.model = model
        normaliser_spec = b"".join(
            value
            for field, value in _iter_protobuf_fields(model)
            if field == _NORMALISER_FIELD
        )
        settings = dict(_iter_protobuf_fields(normaliser_spec))
        self.normalise = Normaliser(
            settings.get(_CHARMAP, b""),
            bool(settings.get(_OPENS_WITH_SPACE, True)),
            bool(settings.get(_SQUEEZES_SPACES, True)),
        )
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        is_byte = processor.is_byte(ids)
        if not any(is_byte) or any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(
                "The model needs byte fallback and pieces that split at spaces."
            )
        self.piece_bytes = np.where(
            is_byte, 1, [len(piece.encode()) for piece in pieces]
        )

    @cached_property
    def _splitter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model + _NORMALISER_OFF)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def _split(self, normalised: Aligned) -> np.ndarray:
        """Tokenise the normalised texts and return their token IDs as one flat array."""
        is_space = normalised.data == SPACE
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[normalised.offsets] = True
        words = unflatten_bytes(
            normalised.data, np.flatnonzero(is_boundary)
        ).dictionary_encode()
        ids_per_word = self._splitter.encode(
            to_bytes_list(words.dictionary), num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(ids_per_word), np.int32)
        sizes = np.fromiter(map(len, ids_per_word), np.int64)
        word_indices = words.indices.to_numpy()
        return ids[
            concat_ranges(sizes_to_offsets(sizes)[word_indices], sizes[word_indices])
        ]

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's token IDs and their start and end byte offsets in the source."""
        normalised = self.normalise(texts)
        ids = self._split(normalised)
        piece_offsets = sizes_to_offsets(self.piece_bytes[ids])
        row_offsets = np.searchsorted(piece_offsets, normalised.offsets)
        counts = np.diff(row_offsets)
        starts = normalised.origins[piece_offsets[:-1]]
        ends = np.roll(starts, -1)
        ends[row_offsets[1:][counts > 0] - 1] = normalised.ends[counts > 0]
        text_starts = np.repeat(flatten_bytes(texts)[1][:-1].astype(np.int32), counts)
        return [
            to_list_array(row_offsets, values)
            for values in (ids, starts - text_starts, ends - text_starts)
        ]

    def decode(self, ids: pa.Array) -> list[pa.Array]:
        rows = ids.to_numpy(zero_copy_only=False)
        return [
            pa.array(
                [self._decoder.decode(r) if len(r) else "" for r in rows], pa.string()
            )
        ]

    def round_trip(self, texts: pa.Array) -> list[pa.Array]:
        encoded = self.encode(texts)
        return encoded + self.decode(encoded[0])


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, decode: bool = False
) -> DataFrame:
    """Add token ``ids`` (without BOS or EOS) and each piece's byte span in ``starts`` and ``ends``.

    Spans are contiguous. If one source character produces several pieces, the last gets the
    character's span and the others get empty spans. Empty text produces no pieces. If ``decode``
    is true, also add ``decoded``, the text decoded from the IDs.
    """
    model = PieceModel(read_vocabulary(docs.sparkSession, model_path, DEFAULT_MODEL))
    outputs = dict.fromkeys(("ids", "starts", "ends"), "array<int>")
    if decode:
        return map_shards(
            docs, [sanitize_text()], outputs | {"decoded": "string"}, model.round_trip
        )
    return map_shards(docs, [sanitize_text()], outputs, model.encode)


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, skipping nulls and out-of-vocabulary IDs."""
    model = PieceModel(
        read_vocabulary(encoded_df.sparkSession, model_path, DEFAULT_MODEL)
    )
    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(model.piece_bytes) - 1)
    )
    ids = coalesce(valid_ids, array()).cast("array<int>")
    return map_shards(encoded_df, [ids], {"decoded": "string"}, model.decode)
