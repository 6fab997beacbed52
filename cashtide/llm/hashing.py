"""Vectorized 64-bit hashing of words, word n-grams and byte n-grams over batches of texts."""

import re

import numpy as np
import pyarrow as pa

from cashtide.llm.arrays import (
    get_bytes_and_offsets,
    concat_ranges,
    reduce_sliding_windows,
)

SPACE = ord(" ")
# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps bytes in the given character class to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


SPLIT_AT_WHITE_SPACE = build_translation_table(rb"[\x20\x09-\x0D]")
SPLIT_AT_PUNCTUATION = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return a flat array of word hashes and each text's offset into it."""
    data, offsets = get_bytes_and_offsets(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets, SPACE).tobytes().translate(translation_table), np.uint8
    )
    in_word = normalized != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash words in 8-byte blocks. Most words fit in a single block.
    blocks = _read_uint64_windows(normalized)
    hashes = mix64(_keep_leading_bytes(blocks[starts], lengths)) + lengths.view(
        np.uint64
    )
    long_word_indices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    block_hashes = mix64(
        _keep_leading_bytes(
            blocks[starts[word_indices] + block_offsets],
            lengths[word_indices] - block_offsets,
        )
    )
    np.add.at(hashes, word_indices, mix64(block_hashes + block_offsets.view(np.uint64)))
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def hash_word_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the word n-gram starting at each position, zero-padding past the last word."""
    hashes = word_hashes.copy()
    for shift in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += word_hashes[shift:]
    return mix64(hashes)


def hash_byte_ngrams(data: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` bytes."""
    values, initial_width = (
        (_read_uint64_windows(data)[:-7], 8) if n >= 8 else (data.astype(np.uint64), 1)
    )
    return reduce_sliding_windows(
        lambda left, right: left * GOLDEN_GAMMA + (right ^ (right >> np.uint64(29))),
        mix64(values),
        n,
        initial_width,
    )


def _read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian integer."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _keep_leading_bytes(blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return blocks << (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
