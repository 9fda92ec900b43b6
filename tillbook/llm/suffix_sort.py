"""Sort one bucket of suffixes and compute longest common prefix (LCP) lengths."""

import numpy as np

from tillbook.llm.arrays import concat_ranges


class PackedStrings:
    """Zero-padded byte strings packed into big-endian words to compare eight bytes at a time.

    The last word stores the length, which distinguishes padding from real zero bytes.
    """

    def __init__(self, rows: np.ndarray, lengths: np.ndarray):
        padded = np.zeros((len(rows), (rows.shape[1] + 15) // 8 * 8), np.uint8)
        padded[:, : rows.shape[1]] = rows
        self.words = padded.view("<u8").byteswap(inplace=True)
        self.words[:, -1] = self.lengths = lengths

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes for each pair of row indices in ``a`` and ``b``."""
        differs = self.words[a] != self.words[b]
        differs[:, -1] = True
        word_idx = differs.argmax(axis=1)
        diff_bits = (self.words[a, word_idx] ^ self.words[b, word_idx]).astype(">u8")
        byte_idx = (diff_bits.view(np.uint8).reshape(-1, 8) > 0).argmax(axis=1)
        return np.minimum(
            8 * word_idx + byte_idx, np.minimum(self.lengths[a], self.lengths[b])
        )

    def order(self) -> np.ndarray:
        """Argsort the rows ascending with multikey quicksort (Bentley and Sedgewick, 1997).

        Each range is partitioned three ways on one word of a pivot, and only the equal partition
        advances to the next word. Each step is vectorized across all unsorted ranges.
        """
        n_rows, n_words = self.words.shape
        order = np.arange(n_rows)
        rng = np.random.default_rng(0)
        starts, sizes, depths = np.array([[0], [n_rows], [0]])
        while (unsorted := (sizes > 1) & (depths < n_words)).any():
            starts = starts[unsorted]
            sizes = sizes[unsorted]
            depths = depths[unsorted]
            rows = order[concat_ranges(starts, sizes)]
            range_ids = np.repeat(np.arange(len(sizes)), sizes)
            pivots = self.words[order[starts + rng.integers(sizes)], depths][range_ids]
            words = self.words[rows, depths[range_ids]]
            side = (words >= pivots).astype(np.uint8) + (words > pivots)
            split_sizes = (
                np.bincount(3 * range_ids + side, minlength=3 * len(sizes))
                .reshape(-1, 3)
                .T
            )
            starts = (starts + split_sizes.cumsum(axis=0) - split_sizes).ravel()
            sizes = split_sizes.ravel()
            depths = np.concatenate([depths, depths + 1, depths])
            order[concat_ranges(starts, sizes)] = rows[np.argsort(side, kind="stable")]
        return order


def find_repeat_extents(
    rows: np.ndarray,
    context_lengths: np.ndarray,
    suffix_lengths: np.ndarray,
    min_length: int,
    min_lcp: int,
) -> np.ndarray:
    """Return how far repeats of at least ``min_length`` bytes extend before and after each anchor.

    Each row has its anchor at column ``min_length - min_lcp``, with ``context_lengths`` bytes of
    left context and a suffix of ``suffix_lengths`` bytes starting at the anchor. Rows are
    compared with their anchors aligned.

    Sorted suffixes that share their first ``min_lcp`` bytes form a group, whose LCP is the minimum
    over adjacent pairs. A member's longest backward match is with a neighbour when sorted by
    reversed left context. The group is then split at its minimum LCP and the process repeats.
    """
    anchor = min_length - min_lcp
    suffixes = PackedStrings(rows[:, anchor:], suffix_lengths)
    order = suffixes.order()
    lcp = np.append(0, suffixes.common_prefix(order[:-1], order[1:]))[: len(order)]
    lcp[lcp < min_lcp] = 0
    in_group = (lcp > 0) | np.roll(lcp > 0, -1)
    candidates, lcp = order[in_group], lcp[in_group]

    contexts = PackedStrings(
        rows[candidates, :anchor][:, ::-1], context_lengths[candidates]
    )
    context_rank = np.argsort(contexts.order())
    extents = np.zeros((2, len(rows)), np.int64)
    members = np.arange(len(candidates))
    while len(members):
        is_start = lcp == 0
        group_ids = is_start.cumsum() - 1
        group_lcp = np.minimum.reduceat(
            np.where(is_start, min_length, lcp), np.flatnonzero(is_start)
        )[group_ids]
        ranked = members[
            np.argsort(group_ids * len(candidates) + context_rank[members])
        ]
        a = ranked[~is_start]
        b = ranked[np.roll(~is_start, -1)]
        match_lengths = np.stack([contexts.common_prefix(a, b), group_lcp[~is_start]])
        match_lengths *= match_lengths.sum(axis=0) >= min_length
        for row_ids in (candidates[a], candidates[b]):
            extents[:, row_ids] = np.maximum(extents[:, row_ids], match_lengths)
        lcp[lcp == group_lcp] = 0
        in_group = (lcp > 0) | np.roll(lcp > 0, -1)
        members, lcp = members[in_group], lcp[in_group]
    return extents
