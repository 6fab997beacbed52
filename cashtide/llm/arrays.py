"""Helpers for processing Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text, so process it in small chunks.
CHUNK_BYTES = 2**18


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about ``size`` bytes of ``column``, which must not contain nulls."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        for start, end in pairwise(
            [*find_run_starts(cumulative_bytes // size), len(batch)]
        ):
            yield batch.slice(start, end - start)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column. The last offset is the total length."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` does not cross an item boundary."""
    mask = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    mask[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def reduce_sliding_windows(
    combine, values: np.ndarray, width: int, current_width: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` positions by repeatedly doubling the window size.

    Each input value already covers ``current_width`` positions. The last step may combine overlapping windows,
    which is valid for min, max and hashes but not for sums.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
