"""Tokenize a shard of texts into dictionary-encoded words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import unflatten_bytes, flatten_bytes, sizes_to_offsets

# Word separator byte sets. Bytes of non-ASCII characters are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """Encoded words of all texts, in order. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    byte_offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on ``separators``, lowercase ASCII letters and dictionary-encode the words."""
    data, byte_offsets = flatten_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = raw.translate(bytes(range(256)).lower(), separators)
    encoded = unflatten_bytes(
        word_bytes, sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, byte_offsets)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts,
        ends,
        byte_offsets,
    )
