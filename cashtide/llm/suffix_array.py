"""Suffix array construction by two-stage sorting.

Implements Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999). Only suffixes
that are smaller than their successor, about half of them, are sorted by comparison. The order of the rest is induced
from their successors in a single scan over the first-byte buckets.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cashtide.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

# Adjacent suffixes are compared in batches of this size to keep their prefixes in the CPU cache.
COMPARISON_BATCH_SIZE = 2048


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a non-empty byte array, sorted by their first ``depth`` bytes, zero-padded."""
    run_starts = find_run_starts(text)
    run_lengths = np.diff(run_starts, append=len(text))
    is_ascending = np.append(text[run_starts[1:]] > text[run_starts[:-1]], False)
    run_length_by_end = np.zeros(len(text), np.int64)
    run_length_by_end[run_starts + run_lengths - 1] = run_lengths

    # Stage 1: place the directly sorted suffixes at the end of their buckets.
    suffix_array = np.empty(len(text), np.int64)
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    sorted_suffixes = _sort_suffixes_by_prefix(
        text, np.flatnonzero(np.repeat(is_ascending, run_lengths)), depth
    )
    n_sorted = np.bincount(text[sorted_suffixes], minlength=256)
    suffix_array[concat_ranges(bucket_offsets[1:] - n_sorted, n_sorted)] = (
        sorted_suffixes
    )

    # Stage 2: for each completed bucket, append its predecessor suffixes to the front section of later buckets.
    write_offsets = bucket_offsets[:-1].copy()

    def induce(suffixes: np.ndarray) -> None:
        first_bytes = text[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(write_offsets, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        write_offsets[:] += counts

    induce(np.array([len(text) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Predecessors within a run of this byte belong to the same bucket. Induce them by distance from the run's end.
        run_ends = suffix_array[bucket_offsets[byte] : write_offsets[byte]]
        n_remaining = run_length_by_end[run_ends] - 1
        distances = concat_ranges(1, n_remaining)
        induce(
            (np.repeat(run_ends, n_remaining) - distances)[
                np.argsort(distances, kind="stable")
            ]
        )

        predecessors = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        induce(predecessors[(text[predecessors] > byte) & (predecessors >= 0)])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous entry, capped at ``depth``."""
    prefixes = _get_prefix_windows(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), COMPARISON_BATCH_SIZE):
        batch = prefixes[suffix_array[start - 1 : start + COMPARISON_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp


def _sort_suffixes_by_prefix(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by prefix. An integer presort on the first eight bytes speeds up the full merge sort."""
    suffixes = suffixes[
        np.argsort(
            _get_prefix_windows(text, 8)[suffixes].view(">u8").ravel().astype(np.uint64)
        )
    ]
    return suffixes[
        np.argsort(
            _get_prefix_windows(text, depth)[suffixes].view(f"V{depth}").ravel(),
            kind="stable",
        )
    ]


def _get_prefix_windows(text: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([text, np.zeros(width - 1, np.uint8)]), width
    )
