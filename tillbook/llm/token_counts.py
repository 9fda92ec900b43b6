"""Byte-level BPE token counts, updated incrementally without re-encoding whole documents.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. Each
document stores a segment tree of these counts. Re-encoding starts just before an edit and stops
once the new pre-token boundaries realign with the old ones. The sums then propagate to the root.
"""

import base64
from collections import deque
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array

from tillbook.llm.segment_tree import CHARS, SegmentTree
from tillbook.llm.shards import map_shards, sanitize_text
from tillbook.llm.vocabularies import read_vocabulary

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"

# Pre-tokenization regex used by the byte-level vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern reads at most this many characters past a pre-token, and none before it.
_LOOKAHEAD = 2

_PRE_TOKENS_PER_LEAF = 16
_PRE_TOKEN_CACHE_SIZE = 1 << 17


class _Change(NamedTuple):
    """A replaced span, with offsets adjusted for all earlier edits, and its change in length."""

    start: int
    end: int
    growth: int


def _iter_leaf_boundaries(
    tree: SegmentTree, first_leaf: int, position: int, pending: deque[_Change]
) -> Iterator[tuple[int, int]]:
    """Yield ``(leaf, end offset)`` for leaves from ``first_leaf`` on whose end no change affects.

    Offsets refer to the edited text. Changes are popped from ``pending`` as the scan passes them.
    """
    for leaf in range(first_leaf, len(tree.leaves)):
        position += int(tree.leaves[leaf, CHARS])
        while pending and pending[0].end <= position:
            position += pending.popleft().growth
        if not pending or pending[0].start >= position + _LOOKAHEAD:
            yield leaf, position


class TokenCounter:
    """Builds and updates token trees for one vocabulary. Special tokens count as ordinary text."""

    def __init__(self, ranks_file: bytes):
        self.ranks_file = ranks_file
        self.pattern = regex.compile(PRE_TOKEN_PATTERN)

    @cached_property
    def _count(self) -> Callable[[str], int]:
        entries = map(bytes.split, self.ranks_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        return lru_cache(_PRE_TOKEN_CACHE_SIZE)(
            lambda pre_token: len(encoding.encode_ordinary(pre_token))
        )

    def _leaves(self, pre_tokens: list[str], leaf_size: int) -> np.ndarray:
        counts = [
            np.fromiter(map(fn, pre_tokens), np.int32, len(pre_tokens))
            for fn in (len, self._count)
        ]
        return np.add.reduceat(
            counts, np.arange(0, len(pre_tokens), leaf_size), axis=1
        ).T

    def build(self, text: str) -> SegmentTree:
        return SegmentTree.over(
            self._leaves(self.pattern.findall(text), _PRE_TOKENS_PER_LEAF)
        )

    def _follow(
        self, tree: SegmentTree, edited_text: str, pending: deque[_Change]
    ) -> int:
        """Update the tree for the next pending change and any that closely follow it.

        Returns the number of re-encoded characters.
        """
        first_leaf, start = tree.find(max(pending[0].start - _LOOKAHEAD, 0))
        boundaries = _iter_leaf_boundaries(tree, first_leaf, start, pending)
        last_leaf, boundary = next(boundaries)
        pre_tokens = []
        for match in self.pattern.finditer(edited_text, start):
            pre_tokens.append(match[0])
            while match.end() > boundary:
                last_leaf, boundary = next(boundaries)
            if match.end() == boundary:
                break
        # Leaves may grow to twice their default size before new ones are allocated.
        required_size = -(-len(pre_tokens) // (last_leaf + 1 - first_leaf))
        leaf_size = (
            required_size
            if 0 < required_size <= 2 * _PRE_TOKENS_PER_LEAF
            else _PRE_TOKENS_PER_LEAF
        )
        tree.replace(first_leaf, last_leaf, self._leaves(pre_tokens, leaf_size))
        return boundary - start

    def edit(self, tree: SegmentTree, text: str, edits: list[dict]) -> tuple[str, int]:
        """Apply sorted edits to a text and its tree, copying the text only once."""
        parts, pending, end, shift = [], deque(), 0, 0
        for edit in edits:
            start = min(max(edit["start"], end), len(text))
            replacement = edit["replacement"] or ""
            parts += text[end:start], replacement
            end = min(max(edit["end"], start), len(text))
            pending.append(
                _Change(start + shift, end + shift, len(replacement) - (end - start))
            )
            shift += pending[-1].growth
        edited_text = "".join([*parts, text[end:]])
        n_reencoded = 0
        while pending:
            n_reencoded += self._follow(tree, edited_text, pending)
        return edited_text, n_reencoded

    def index_shard(self, texts: pa.Array) -> list[pa.Array]:
        return _serialize_trees([self.build(text) for text in texts.to_pylist()])

    def edit_shard(
        self, texts: pa.Array, tree_blobs: pa.Array, edits: pa.Array
    ) -> list[pa.Array]:
        trees, results = [], []
        for text, blob, row_edits in zip(
            texts.to_pylist(), tree_blobs.to_pylist(), edits.to_pylist()
        ):
            tree = SegmentTree(
                np.frombuffer(bytearray(blob or b""), "<i4").reshape(-1, 2)
            )
            trees.append(
                tree if blob and tree.sums[1, CHARS] == len(text) else self.build(text)
            )
            results.append(self.edit(trees[-1], text, row_edits or []))
        edited_texts, n_reencoded = zip(*results)
        return [
            pa.array(edited_texts),
            *_serialize_trees(trees),
            pa.array(n_reencoded, pa.int64()),
        ]


_TREE_COLUMNS = {"token_tree": "binary", "n_tokens": "long"}


def _serialize_trees(trees: list[SegmentTree]) -> list[pa.Array]:
    blobs = [tree.sums.astype("<i4").tobytes() for tree in trees]
    return [
        pa.array(blobs, pa.binary()),
        pa.array([tree.tokens for tree in trees], pa.int64()),
    ]


def index_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` that later edits need. Store both with the text."""
    counter = TokenCounter(
        read_vocabulary(docs.sparkSession, ranks_path, DEFAULT_RANKS_FILE)
    )
    return map_shards(docs, [sanitize_text()], _TREE_COLUMNS, counter.index_shard)


def apply_edits(
    indexed_docs: DataFrame, edits: Column, ranks_path: str | None = None
) -> DataFrame:
    """Edit ``text``, update ``n_tokens`` and ``token_tree``, and add ``n_reencoded`` (characters).

    ``edits`` is an array of ``(start, end, replacement)`` in any order. Offsets are code points in
    the current text, with ``end`` exclusive. Spans are clipped to the text bounds and to avoid
    overlapping edits that sort before them. A null replacement deletes the span; a null array,
    edit or offset is a no-op. Rows whose tree is null or does not match the text length are
    re-encoded in full.
    """
    counter = TokenCounter(
        read_vocabulary(indexed_docs.sparkSession, ranks_path, DEFAULT_RANKS_FILE)
    )
    valid_edits = F.filter(
        edits.cast(EDITS_TYPE), lambda e: e["start"].isNotNull() & e["end"].isNotNull()
    )
    inputs = [sanitize_text(), col("token_tree"), sort_array(valid_edits)]
    outputs = {"text": "string", **_TREE_COLUMNS, "n_reencoded": "long"}
    return map_shards(indexed_docs, inputs, outputs, counter.edit_shard)
