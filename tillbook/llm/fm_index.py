"""A per-shard FM-index (Ferragina and Manzini, 2000) with vectorized phrase search."""

import numpy as np

from tillbook.llm.arrays import run_start_mask, sizes_to_offsets, runs

# Suffix array sampling interval. Other text positions are recovered by stepping back to a sample.
_SAMPLE_STEP = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique 0 sentinel."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_len, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << symbol_bits | padded[offset : offset + size]
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        starts, sizes = runs(run_start_mask(keys[key_order]))
        rank[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_len]
        prefix_len *= 2
    return order


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = sizes_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self.before[word_idx] + np.bitwise_count(self.words[word_idx] & mask)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, where all zeros precede all ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FMIndex:
    """An index for phrase search over a text of positive symbols, without storing the text.

    The Burrows-Wheeler transform is stored as a wavelet tree with one bit vector per level. Levels
    split on the lowest bit first, so the leaves are in symbol order, and a single descent from a
    row along a symbol gives the LF mapping: the count of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        symbols = np.append(symbols, 0).astype(np.min_scalar_type(alphabet_size))
        order = suffix_array(symbols)
        is_sampled = order % _SAMPLE_STEP == 0
        self.size = len(order)
        self.sampled = _RankBitVector(is_sampled)
        self.samples = order[is_sampled]
        self.levels = []
        bwt = symbols[order - 1]
        for level in range(alphabet_size.bit_length()):
            bits = (bwt >> level & 1).astype(bool)
            self.levels.append(_RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range matching each phrase ``symbols[end - length:end]``."""
        rows = np.zeros((2, len(ends)), np.int64)
        rows[1] = self.size
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            symbol = symbols[ends[active] - step]
            bounds = rows[:, active]
            for level, bit_vector in enumerate(self.levels):
                bounds = bit_vector.descend(bounds, symbol >> level & 1)
            rows[:, active] = bounds
            active = active[(bounds[0] < bounds[1]) & (lengths[active] > step)]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position at which each row's suffix starts."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_STEP):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for bit_vector in self.levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions
