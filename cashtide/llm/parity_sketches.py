"""Shingle sets and their parity sketches.

Each shingle is XOR-ed into the sketch position selected by its hash. Shingles shared by two sets cancel out, so the
Hamming distance between their sketches is a lower bound on the size of the symmetric difference. Sketches used as join
keys have a 64-bit *cell* per position to avoid collisions between unrelated sets. Sketches used for pairwise comparison
have a single bit per position.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cashtide.llm.arrays import (
    valid_window_mask,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from cashtide.llm.hashing import (
    SPLIT_AT_WHITE_SPACE,
    hash_word_ngrams,
    mix64,
    hash_words,
)

# Minimum ratio of a sketch's cell count to the count required by the pigeonhole principle.
CELL_SURPLUS = 1.6
FIRST_BAND = 5
BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (``shingle_words``) and the Jaccard similarity threshold for a match (``min_percent``)."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )

    def allows(self, difference, total_size):
        """Return whether two sets with this symmetric difference and sum of sizes meet the similarity threshold."""
        return difference * (100 + self.min_percent) <= total_size * (
            100 - self.min_percent
        )

    def cells_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many cells guarantee one shared with any matching set: the maximum symmetric difference + 1."""
        return sizes * (100 - self.min_percent) // self.min_percent + 1

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's size band. Sketches in band b have 2**b cells."""
        return np.maximum(
            np.ceil(np.log2(CELL_SURPLUS * self.cells_needed(sizes))), FIRST_BAND
        ).astype(np.int64)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes concatenated into one array, and the size of each set."""
    words, offsets = hash_words(texts, SPLIT_AT_WHITE_SPACE)
    n_words = np.diff(offsets)
    padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    shingles = hash_word_ngrams(words, shingle_words)[
        valid_window_mask(lengths_to_offsets(n_words + padding), shingle_words)
    ]
    counts = np.maximum(n_words + padding - shingle_words + 1, 0)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    row = np.repeat(np.arange(len(texts)), counts)
    distinct = find_run_starts(shingles, row)
    return shingles[distinct], np.bincount(row[distinct], minlength=len(texts))


def build_sketch_cells(
    shingles: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> dict[str, np.ndarray]:
    """Return each set's sketch cells as arrays of ``row``, ``band``, join ``key`` and ``n_spare``.

    A pair is joined in the band of its smaller set, so each set is sketched for every band that could contain a smaller
    match. All non-empty cells are emitted, padded with empty cells only to reach the required count. ``n_spare`` is the
    number of cells emitted in the band beyond that count.
    """
    min_band = similarity.band(-(-sizes * similarity.min_percent // 100))
    n_bands = np.where(sizes > 0, similarity.band(sizes) - min_band + 1, 0)
    row = np.repeat(np.arange(len(sizes)), n_bands)
    band = concat_ranges(min_band, n_bands)
    n_required = np.minimum(
        similarity.cells_needed(sizes[row]),
        np.ceil(2**band / CELL_SURPLUS).astype(np.int64),
    )

    # The top bits select the cell, so each cell's shingles are contiguous in sorted order.
    members = shingles[concat_ranges(lengths_to_offsets(sizes)[row], sizes[row])]
    sketch = np.repeat(np.arange(len(row)), sizes[row])
    cell = (members >> (64 - band).view(np.uint64)[sketch]).view(np.int64)
    starts = find_run_starts(sketch, cell)
    sketch = sketch[starts]
    cell = cell[starts]
    parity = np.bitwise_xor.reduceat(members, starts)

    n_spare = np.bincount(sketch, minlength=len(row)) - n_required
    for sketch_id in np.flatnonzero(n_spare < 0):
        empty_cells = np.setdiff1d(
            np.arange(2 ** band[sketch_id]), cell[sketch == sketch_id]
        )[: -n_spare[sketch_id]]
        sketch = np.append(sketch, np.full(len(empty_cells), sketch_id))
        cell = np.append(cell, empty_cells)
        parity = np.pad(parity, (0, len(empty_cells)))
    key = parity ^ mix64((1 << band)[sketch] + cell)
    return {
        "row": row[sketch],
        "band": band[sketch],
        "key": key.view(np.int64),
        "n_spare": n_spare.clip(0)[sketch],
    }


def build_bit_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return equal-width bit sketches, packed as one row of 64-bit words per set."""
    width = max(1 << int(BITS_PER_SHINGLE * sizes.max() - 1).bit_length(), 64)
    flip_counts = np.zeros(len(sizes) * width, np.uint8)
    np.add.at(
        flip_counts,
        np.repeat(width * np.arange(len(sizes)), sizes) + (shingles & width - 1),
        np.uint8(1),
    )
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(sizes), -1)
