"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from cashtide.llm.arrays import (
    get_bytes_and_offsets,
    iter_chunks,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from cashtide.llm.documents import select_keyed_text

ID_TYPE = np.dtype("<u4")
ENCODED_AT_ONCE = 2**22
WORDS_PER_CALL = 256
MAX_REMEMBERED_BYTES = 2**24


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``max_tokens``, without a shuffle.

    Returns one row per piece: ``doc_id``, its token offset in the document (``start``), its ``length``, the
    document's total ``doc_tokens``, and the ``ids`` as little-endian unsigned 32-bit integers. The tokenizer file is
    read on the driver.

    Null or empty text yields only ``end_id``, and text is never truncated. Every row is tokenized, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _get_token_byte_lengths(tokenizer))
    )
    tokenize_batches = partial(
        _tokenize_and_split, shared=shared, end_id=end_id, max_tokens=max_tokens
    )
    texts = select_keyed_text(docs).select("doc_id", "text")
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length for a plain byte-level BPE tokenizer, or None for any other tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(token.content.split() == [token.content] for token in added_tokens)
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, end_id: int, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, token_bytes = shared.value
    encode = (
        partial(_encode_texts, tokenizer)
        if token_bytes is None
        else _WordEncoder(tokenizer, token_bytes).encode
    )
    for chunk in iter_chunks(batches, size=ENCODED_AT_ONCE):
        ids, offsets = encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // max_tokens)
        row = np.repeat(np.arange(len(chunk)), n_pieces)
        start = max_tokens * concat_ranges(0, n_pieces)
        length = np.minimum(doc_tokens[row] - start, max_tokens)
        columns = {
            "doc_id": chunk["doc_id"].take(row),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[row],
        }
        yield pa.record_batch(
            columns
            | {
                "ids": _array_from_offsets(
                    pa.binary(), ids, ID_TYPE.itemsize * lengths_to_offsets(length)
                )
            }
        )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and each text's offset into them."""
    id_lists = [
        encoding.ids
        for start in range(0, len(texts), WORDS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts.slice(start, WORDS_PER_CALL).to_pylist(), add_special_tokens=False
        )
    ]
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
        [len(ids) for ids in id_lists]
    )


class _WordEncoder:
    """Caches token ids per distinct word, making byte-level BPE encoding several times faster with identical output.

    Byte-level BPE pre-tokenizes with a fixed regex and merges only within pre-tokens. The regex always splits before
    a space followed by a non-whitespace character, and between an ASCII letter and a following ASCII non-letter.
    """

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray):
        self.tokenizer = tokenizer
        self.token_bytes = token_bytes
        self.added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = get_bytes_and_offsets(texts)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = _word_start_mask(data)
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for token in self.added_tokens:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _array_from_offsets(pa.string(), data, boundaries).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if self.words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[
            pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        ] = np.arange(len(self.words))
        cache_indices = cache_indices[:-1]

        data, offsets = get_bytes_and_offsets(distinct_words)
        can_concat = _word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        for token in self.added_tokens:
            can_concat &= ~np.asarray(pc.match_substring(distinct_words, token))
        for mask, encode in (
            (can_concat, self._encode_joined),
            (~can_concat, partial(_encode_texts, self.tokenizer)),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
            ids, id_offsets = encode(words := distinct_words.take(cache_misses))
            self.words = pa.concat_arrays([self.words, words])
            self.ids = pa.concat_arrays(
                [self.ids, build_list_array(ids, np.diff(id_offsets))]
            )
        return self.ids.take(cache_indices)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated batches, recovering word offsets from the token byte lengths.

        Every word must start at a pre-tokenizer boundary.
        """
        data, offsets = get_bytes_and_offsets(words)
        joined_words = _array_from_offsets(
            pa.string(), data, np.append(offsets[:-1:WORDS_PER_CALL], offsets[-1])
        )
        ids, _ = _encode_texts(self.tokenizer, joined_words)
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces followed by a byte that cannot start whitespace."""
    next_bytes = data[1:]
    # In UTF-8, non-ASCII whitespace has the lead byte 0xC2 or 0xE1 to 0xE3.
    is_non_whitespace = (
        (next_bytes > 0x20) & (next_bytes != 0xC2) & (next_bytes - np.uint8(0xE1) > 2)
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == 0x20) & is_non_whitespace
    return is_word_start


def _array_from_offsets(
    kind: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )
