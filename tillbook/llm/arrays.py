"""Helpers for ragged arrays within a task, stored as a flat array plus row start offsets."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads values over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each position in the flat array."""
    return np.searchsorted(offsets, positions, "right") - 1


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: entries that differ from the previous entry in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def merge_spans(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray):
    """Merge overlapping or adjacent flat spans within each row and return sorted starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    start_mask = run_start_mask(positions_to_rows(offsets, starts))
    start_mask[1:] |= starts[1:] > ends[:-1]
    run_starts, run_lengths = runs(start_mask)
    return starts[run_starts], ends[run_starts + run_lengths - 1]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_list(strings: pa.Array) -> list[bytes]:
    """Convert to a list of bytes. ``to_pylist`` is far slower, as it creates Arrow scalars."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted flat spans into one list of row-relative ``(start, end)`` structs per row."""
    row_starts = offsets[positions_to_rows(offsets, starts)]
    bounds = [(bound - row_starts).astype(np.int32) for bound in (starts, ends)]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return to_list_array(np.searchsorted(starts, offsets), spans)
