"""SentencePiece normalisation that tracks the source offset of each byte.

A model's rules are compiled into a double-array trie of source sequences and a pool of their
replacements. At each position the longest matching sequence is replaced.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    positions_to_rows,
    concat_ranges,
)

SPACE = ord(" ")
# SentencePiece's whitespace marker. Occurrences in input text are therefore treated as spaces.
SPACE_MARK = "▁"


class Aligned(NamedTuple):
    """Normalised texts, with the flat source position of each byte and of each text's end."""

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Aligned":
        """Drop the bytes at the given positions, which must be sorted."""
        data = np.delete(self.data, positions)
        origins = np.delete(self.origins, positions)
        offsets = self.offsets - positions.searchsorted(self.offsets)
        return Aligned(data, offsets, origins, self.ends)


def _identity_alignment(texts: pa.Array) -> Aligned:
    data, offsets = flatten_bytes(texts)
    origins = np.arange(len(data), dtype=np.int32)
    origins[data & 0xC0 == 0x80] = 0
    return Aligned(data, offsets, np.maximum.accumulate(origins), offsets[1:])


def _longest_matches(trie: np.ndarray, text: Aligned) -> tuple[np.ndarray, ...]:
    """Return the start, length and pool offset of each non-overlapping leftmost-longest match."""

    def get_child_offsets(units: np.ndarray) -> np.ndarray:
        return units >> 10 << ((units & 1 << 9) >> 6)

    lengths, pool_offsets = np.zeros((2, len(text.data)), np.int32)
    starts = np.flatnonzero(text.data & 0xC0 != 0x80)
    row_ends = text.offsets[positions_to_rows(text.offsets, starts) + 1]
    nodes = np.full(len(starts), get_child_offsets(trie[0]))
    depth = 0
    while len(starts):
        byte = text.data[starts + depth]
        units = trie[nodes ^ byte]
        nodes = nodes ^ byte ^ get_child_offsets(units)
        depth = depth + 1
        has_transition = units & 0x800000FF == byte
        is_terminal = has_transition & (units & 1 << 8 > 0)
        lengths[starts[is_terminal]] = depth
        pool_offsets[starts[is_terminal]] = trie[nodes[is_terminal]] & 0x7FFFFFFF
        is_active = has_transition & (starts + depth < row_ends)
        starts = starts[is_active]
        row_ends = row_ends[is_active]
        nodes = nodes[is_active]

    starts = np.flatnonzero(lengths)
    for start in starts[:-1][(starts + lengths[starts])[:-1] > starts[1:]]:
        lengths[start + 1 : start + lengths[start]] = 0
    starts = np.flatnonzero(lengths)
    return starts, lengths[starts], pool_offsets[starts]


def _replace(text: Aligned, charmap: bytes) -> Aligned:
    trie_bytes = int.from_bytes(charmap[:4], "little")
    trie = np.frombuffer(charmap, "<u4", trie_bytes // 4, 4)
    pool = np.frombuffer(charmap, np.uint8, offset=4 + trie_bytes)
    starts, lengths, pool_offsets = _longest_matches(trie, text)
    terminators = np.flatnonzero(pool == 0)
    sizes = terminators[terminators.searchsorted(pool_offsets)] - pool_offsets
    repeats = np.ones(len(text.data), np.int32)
    repeats[concat_ranges(starts, lengths)] = 0
    repeats[starts] = sizes
    new_positions = sizes_to_offsets(repeats)
    data = np.repeat(text.data, repeats)
    data[concat_ranges(new_positions[starts], sizes)] = pool[
        concat_ranges(pool_offsets, sizes)
    ]
    return Aligned(
        data, new_positions[text.offsets], np.repeat(text.origins, repeats), text.ends
    )


def _collapse_spaces(text: Aligned) -> Aligned:
    """Remove leading spaces and collapse consecutive spaces."""
    is_space = text.data == SPACE
    at_start_or_after_space = np.append(True, is_space)
    at_start_or_after_space[text.offsets] = True
    return text.without(np.flatnonzero(is_space & at_start_or_after_space[:-1]))


def _replace_space_marks(text: Aligned) -> Aligned:
    first, second, third = SPACE_MARK.encode()
    data = text.data.copy()
    marker_starts = np.flatnonzero(data == first)
    marker_starts = marker_starts[
        (data[marker_starts + 1] == second) & (data[marker_starts + 2] == third)
    ]
    data[marker_starts] = SPACE
    return text._replace(data=data).without((marker_starts[:, None] + [1, 2]).ravel())


def _prepend_space(text: Aligned) -> Aligned:
    is_nonempty = np.diff(text.offsets) > 0
    starts = text.offsets[:-1][is_nonempty]
    data = np.insert(text.data, starts, SPACE)
    origins = np.insert(text.origins, starts, text.origins[starts])
    return Aligned(
        data, text.offsets + sizes_to_offsets(is_nonempty), origins, text.ends
    )


def _trim_ends(text: Aligned) -> Aligned:
    non_space_ends = np.append(0, np.flatnonzero(text.data != SPACE) + 1)
    trim_starts = np.maximum(
        non_space_ends[positions_to_rows(non_space_ends, text.offsets[1:])],
        text.offsets[:-1],
    )
    trim_lengths = text.offsets[1:] - trim_starts
    ends = np.where(
        trim_lengths > 0, np.append(text.origins, 0)[trim_starts], text.ends
    )
    return text._replace(ends=ends).without(concat_ranges(trim_starts, trim_lengths))


class Normaliser(NamedTuple):
    """A model's normalisation settings. An empty ``charmap`` replaces nothing."""

    charmap: bytes
    opens_with_space: bool
    squeezes_spaces: bool

    def __call__(self, texts: pa.Array) -> Aligned:
        text = _identity_alignment(texts)
        if self.charmap:
            text = _replace(text, self.charmap)
        if self.squeezes_spaces:
            text = _collapse_spaces(text)
        text = _replace_space_marks(text)
        if self.opens_with_space:
            text = _prepend_space(text)
        return _trim_ends(text) if self.squeezes_spaces else text
