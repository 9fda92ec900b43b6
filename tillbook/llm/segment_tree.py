"""Per-document segment trees of character and token counts over spans of pre-tokens."""

import numpy as np

CHARS, TOKENS = 0, 1


class SegmentTree:
    """Array-backed segment tree of character and token counts.

    Node 1 is the root, node ``i`` has children ``2i`` and ``2i + 1``, and leaves come last.
    ``sums[node]`` holds the totals for the node's subtree. Unused leaves are zero.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), np.int32)
        sums[width : width + len(leaves)] = leaves
        while width > 1:
            sums[width // 2 : width] = (
                sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(sums)

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[len(self.sums) // 2 :]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, TOKENS])

    def find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing a character position."""
        node, start, width = 1, 0, len(self.leaves)
        while node < width:
            node *= 2
            left_chars = int(self.sums[node, CHARS])
            if position >= start + left_chars and self.sums[node + 1, CHARS]:
                node, start = node + 1, start + left_chars
        return node - width, start

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves ``first`` to ``last`` (inclusive) and update their ancestors' sums.

        If the new leaves do not fit in that range, the tree is rebuilt from the leaf counts.
        """
        if len(leaves) > last + 1 - first:
            spliced = np.concatenate(
                [self.leaves[:first], leaves, self.leaves[last + 1 :]]
            )
            self.sums = SegmentTree.over(spliced[spliced[:, CHARS] > 0]).sums
            return
        low = first + len(self.leaves)
        high = last + len(self.leaves)
        self.sums[low : high + 1] = 0
        self.sums[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, high // 2
            children = self.sums[2 * low : 2 * high + 2]
            self.sums[low : high + 1] = children[::2] + children[1::2]
