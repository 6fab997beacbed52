"""Benchmark decontamination by winnowing.

The method is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
The word k-gram with the minimum hash in each window is selected as a fingerprint. Texts that share a full window
also share its fingerprint, so joining on fingerprints has no false negatives. Each candidate match is then extended
word by word in both directions to verify that it covers a full window.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    reverse,
    size,
    sort_array,
    struct,
    zip_with,
)

from cashtide.llm.arrays import (
    iter_chunks,
    valid_window_mask,
    build_list_array,
    reduce_sliding_windows,
)
from cashtide.llm.documents import KEY, KEY_SCHEMA, select_keyed_text, join_results
from cashtide.llm.hashing import SPLIT_AT_PUNCTUATION, hash_word_ngrams, hash_words
from cashtide.llm.shuffles import join_split, settled
from cashtide.llm.spans import EMPTY_SPANS, total_length, union_spans
from cashtide.scaling.joins import join_lookup

# A Bloom filter built from the benchmark prunes non-matching fingerprints before the join. It uses 2 to 32 MiB.
MIN_FILTER_CELLS = 2**18
MAX_FILTER_CELLS = 2**22

FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint: long, length: long, start: long, context: array<long>>>"
)
# Contexts are padded past text boundaries. Documents and items use different values so that padding never matches.
DOCUMENT_PADDING, ITEM_PADDING = 0, 1


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Find document spans that match ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Returns one row per input
    row with ``doc_id``, ``KEY``, ``n_words``, ``spans`` (maximal spans of matched words), ``n_hit`` (their total
    length), ``items`` (matched item IDs, sorted as strings) and ``contaminated`` (whether at least ``min_percent``
    of the words match). ``gram`` trades fingerprint count against false-positive candidates and does not affect
    the result.

    Null or empty text has no words in either input, and text length is unlimited. Document IDs may be null or
    duplicated. An item with multiple rows counts once; an item with a null ID matches words but is omitted from
    ``items``. Other columns are ignored. An empty ``docs_df`` yields no rows, and an empty benchmark no matches.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    item_fingerprints_df = settled(
        benchmark_df.selectExpr(
            "CAST(item_id AS string) AS item_id", "coalesce(text, '') AS text"
        )
        .mapInArrow(
            partial(_winnow_items, window=window, gram=gram),
            f"item_id string, found {FINGERPRINTS_SCHEMA}",
        )
        .select("item_id", inline("found"))
        .select(
            "item_id", "fingerprint", "length", col("context").alias("item_context")
        )
        .distinct()
    )
    n_fingerprints, lengths = item_fingerprints_df.agg(
        count("*"), collect_set("length")
    ).first()
    bloom = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints_df, n_fingerprints)
    )
    winnow = partial(
        _winnow_documents,
        lengths=lengths or [window],
        window=window,
        gram=gram,
        bloom=bloom,
    )
    doc_fingerprints_df = settled(
        select_keyed_text(docs_df).mapInArrow(
            winnow,
            f"doc_id long, {KEY_SCHEMA}, n_words long, found {FINGERPRINTS_SCHEMA}",
        )
    )

    candidates_df = join_lookup(
        doc_fingerprints_df.select(*KEY, inline("found")),
        item_fingerprints_df,
        ["fingerprint", "length"],
    )
    matches_df = (
        _extend_hits(candidates_df)
        .groupBy(*KEY)
        .agg(
            collect_set("span").alias("spans"),
            sort_array(collect_set("item_id")).alias("items"),
        )
        .withColumn("spans", union_spans(col("spans")))
    )
    return (
        join_split(doc_fingerprints_df.drop("found"), matches_df, list(KEY), "left")
        .withColumns(
            {
                "spans": coalesce("spans", expr(EMPTY_SPANS)),
                "items": coalesce("items", array()),
            }
        )
        .select(
            "doc_id",
            *KEY,
            "n_words",
            "spans",
            total_length(col("spans")).alias("n_hit"),
            "items",
        )
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words")),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination` and return the rest unchanged."""
    contamination_df = find_contamination(docs_df, benchmark_df, **options)
    joined_df, result_col = join_results(
        docs_df, contamination_df.filter("contaminated").select(*KEY).distinct()
    )
    return joined_df.filter(isnull(result_col)).drop(result_col)


def _extend_hits(candidates_df: DataFrame) -> DataFrame:
    """Extend each candidate to its ``span`` of matching words and keep those that cover a full window."""

    def count_leading_true(flags: Column) -> Column:
        return array_position(array_append(flags, False), False) - 1

    left_context_size = size("context") - col("length")
    compared_df = candidates_df.withColumn(
        "same",
        zip_with(
            "context", "item_context", lambda doc_word, item_word: doc_word == item_word
        ),
    )
    n_backward = count_leading_true(reverse(F.slice("same", 1, left_context_size)))
    n_forward = count_leading_true(
        F.slice("same", left_context_size + 1, col("length"))
    )
    span = struct(
        (col("start") - n_backward).alias("start"),
        (col("start") + n_forward).alias("end"),
    )
    return compared_df.withColumn("span", span).filter(
        "span.end - span.start >= length"
    )


def _build_bloom_filter(fingerprints_df: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each fingerprint sets two bits of one 64-bit cell.

    The bit layout must match :func:`_bloom_might_contain`.
    """
    n_cells = min(
        max(1 << (4 * n_fingerprints).bit_length(), MIN_FILTER_CELLS), MAX_FILTER_CELLS
    )
    cell_index = expr(f"shiftright(fingerprint, 12) & {n_cells - 1} AS cell")
    bitmask = expr(
        "bit_or(shiftleft(1L, fingerprint & 63) | shiftleft(1L, shiftright(fingerprint, 6) & 63)) AS bits"
    )
    nonzero_cells = fingerprints_df.groupBy(cell_index).agg(bitmask).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _bloom_might_contain(fingerprints: np.ndarray, cells: np.ndarray) -> np.ndarray:
    bitmask = 1 << (fingerprints & 63) | 1 << (fingerprints >> 6 & 63)
    return cells[fingerprints >> 12 & len(cells) - 1] & bitmask == bitmask


def _winnow_items(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        winnower = _Winnower(chunk["text"], window, gram)
        lengths = np.minimum(winnower.n_words, window)
        for length in np.unique(lengths[lengths > 0]):
            starts, fingerprints = winnower.winnow(length)
            length_mask = lengths[winnower.row_of(starts)] == length
            fingerprint_lists = winnower.described(
                [(length, starts[length_mask], fingerprints[length_mask])], ITEM_PADDING
            )
            yield pa.record_batch(
                {"item_id": chunk["item_id"], "found": fingerprint_lists}
            )


def _winnow_documents(
    batches: Iterable[pa.RecordBatch],
    lengths: list[int],
    window: int,
    gram: int,
    bloom: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        winnower = _Winnower(chunk["text"], window, gram)
        selections = []
        for length in lengths:
            starts, fingerprints = winnower.winnow(length)
            is_candidate = _bloom_might_contain(fingerprints, bloom.value)
            selections.append(
                (length, starts[is_candidate], fingerprints[is_candidate])
            )
        columns = {
            "n_words": winnower.n_words,
            "found": winnower.described(selections, DOCUMENT_PADDING),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", *KEY)} | columns
        )


class _Winnower:
    """Computes winnowing fingerprints for a batch of texts, stored as a flat array of word hashes."""

    def __init__(self, texts: pa.Array, window: int, gram: int):
        self.words, self.offsets = hash_words(texts, SPLIT_AT_PUNCTUATION)
        self.n_words = np.diff(self.offsets)
        self.window, self.gram = window, gram

    def reach(self, length: int) -> int:
        """Return the number of words in a window outside its k-gram, or 0 for short items, which are hashed whole."""
        return self.window - self.gram if length == self.window else 0

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def winnow(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of each k-gram with the minimum hash in some window of ``length`` words."""
        margin = self.reach(length)
        hashes = hash_word_ngrams(self.words, length - margin)
        minima = reduce_sliding_windows(
            np.minimum, np.pad(hashes, (0, margin)), margin + 1
        ) * valid_window_mask(self.offsets, length)
        starts = np.flatnonzero(
            reduce_sliding_windows(np.maximum, np.pad(minima, (margin, 0)), margin + 1)
            == hashes
        )
        return starts, hashes[starts].view(np.int64)

    def described(
        self, selections: list[tuple[int, np.ndarray, np.ndarray]], padding: int
    ) -> pa.ListArray:
        """Group the selected fingerprints by text, each with a context covering every window that could contain it."""
        struct_arrays, row_index_arrays = [], []
        for length, starts, fingerprints in selections:
            row_indices = self.row_of(starts)
            context_positions = starts[:, None] + np.arange(-self.reach(length), length)
            in_bounds = (context_positions >= self.offsets[row_indices, None]) & (
                context_positions < self.offsets[row_indices + 1, None]
            )
            word_hashes = np.where(
                in_bounds,
                self.words.view(np.int64).take(context_positions, mode="clip"),
                padding,
            )
            context = build_list_array(
                word_hashes.ravel(), np.full(len(starts), context_positions.shape[1])
            )
            fields = [
                fingerprints,
                np.full(len(starts), length),
                starts - self.offsets[row_indices],
                context,
            ]
            struct_arrays.append(
                pa.StructArray.from_arrays(
                    fields, ["fingerprint", "length", "start", "context"]
                )
            )
            row_index_arrays.append(row_indices)
        row_indices = np.concatenate(row_index_arrays)
        return build_list_array(
            pa.concat_arrays(struct_arrays).take(np.argsort(row_indices)),
            np.bincount(row_indices, minlength=len(self.n_words)),
        )
