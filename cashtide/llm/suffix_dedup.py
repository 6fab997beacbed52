"""Exact substring deduplication with suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A corpus does not fit in one suffix array, so windows are partitioned
across many small ones such that identical windows are always co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its byte n-grams. A window with a unique anchor cannot be a
   duplicate, which filters out most of the corpus.
2. The remaining windows are keyed by ``home``, a canonical location among their anchor's occurrences. Adjacent windows
   usually share a ``home``, so they are shuffled together as one passage.
3. Passages are hash-partitioned into blocks. Each block's suffix array and LCP array identify its duplicate windows.
4. A ``home`` group too large for one block is split across several. Windows that occur first in their block but may not
   be first globally go through another pass, anchored on the whole window. Each pass reduces the copies of a window
   to a quarter or less.

Hashes are used only for routing. Every removal is based on an exact byte comparison.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    decode,
    encode,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cashtide.llm.arrays import (
    get_bytes_and_offsets,
    iter_chunks,
    valid_window_mask,
    find_run_starts,
    reduce_sliding_windows,
)
from cashtide.llm.documents import KEY, KEY_SCHEMA, select_keyed_text
from cashtide.llm.hashing import hash_byte_ngrams
from cashtide.llm.shuffles import join_split, find_duplicate_keys, settled
from cashtide.llm.spans import (
    EMPTY_SPANS,
    merge_consecutive_spans,
    split_around_spans,
    union_spans,
)
from cashtide.llm.suffix_array import build_lcp_array, build_suffix_array
from cashtide.scaling.joins import broadcast_if_small

BLOCK_BYTES = 2**18
HASH_BATCH_SIZE = 2**16
SEGMENT_KEY = (*KEY, "origin")


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts at an earlier position in the corpus.

    Positions are ordered by document id, then by offset. Substrings are matched against the original input and never
    cross documents. The result has one row per input row: ``doc_id``, ``KEY``, ``n_bytes``, the merged ``removed``
    spans as UTF-8 byte offsets, and the remaining bytes in ``kept``. A removal may split a multi-byte character.

    Null text is treated as empty, and texts may be of any length. Null ids sort last, and different texts with the
    same id are ordered by hash. Duplicate rows count as one document and are not matched against each other. Other
    columns are ignored, and empty input returns no rows. ``block_bytes`` bounds memory and does not affect results.
    """
    spans = find_duplicate_spans(docs, min_bytes, block_bytes)
    texts = join_split(select_keyed_text(docs), spans, list(KEY), "left")
    data = col("text").cast("binary")
    # array_join only accepts strings, so round-trip through Latin-1, which maps bytes to characters one to one.
    parts = transform(
        split_around_spans(data, col("removed")),
        lambda part: decode(part, "ISO-8859-1"),
    )
    return texts.select(
        "doc_id",
        *KEY,
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("removed", expr(EMPTY_SPANS)).alias("removed"),
        when(isnull("removed"), data)
        .otherwise(encode(array_join(parts, ""), "ISO-8859-1"))
        .alias("kept"),
    )


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``KEY`` and the ``removed`` spans of each document that :func:`remove_duplicate_substrings` changes."""
    if not 1 <= min_bytes <= block_bytes // 4:
        raise ValueError(
            "min_bytes must be positive and at most a quarter of block_bytes"
        )
    segments = _split_into_segments(docs, min_bytes, block_bytes // 4)
    anchor_bytes = max(min_bytes * 8 // 25, 1)
    span_dfs = []
    while not span_dfs or not segments.isEmpty():
        passages = settled(
            _find_candidate_passages(segments, min_bytes, anchor_bytes, block_bytes)
        )
        block_results = settled(
            _find_duplicates_by_block(passages, min_bytes, block_bytes)
        )
        span_dfs.append(
            block_results.filter("repeated").select(
                *KEY, struct("start", "end").alias("span")
            )
        )
        segments = block_results.filter("NOT repeated").select(
            *KEY, col("start").alias("origin"), "data"
        )
        anchor_bytes = min_bytes
    doc_spans = (
        reduce(DataFrame.union, span_dfs)
        .groupBy(*KEY)
        .agg(collect_list("span").alias("spans"))
    )
    return doc_spans.select(*KEY, union_spans(col("spans")).alias("removed"))


def _split_into_segments(docs: DataFrame, min_bytes: int, n_windows: int) -> DataFrame:
    """Split texts into overlapping segments of bounded size, so that each window is in exactly one segment."""
    texts = select_keyed_text(docs).filter(octet_length("text") >= min_bytes)
    # The generator expression makes Spark hash and cast each text once instead of once per segment.
    encoded = texts.select(
        inline(array(struct(*KEY, col("text").cast("binary").alias("data"))))
    )
    segment_starts = sequence(
        lit(0).cast("long"), length("data") - min_bytes, lit(n_windows)
    )
    data = substring("data", col("origin") + 1, lit(n_windows + min_bytes - 1))
    return encoded.withColumn("origin", explode(segment_starts)).select(
        *SEGMENT_KEY, data.alias("data")
    )


def _find_candidate_passages(
    segments: DataFrame, min_bytes: int, anchor_bytes: int, block_bytes: int
) -> DataFrame:
    """Return runs of candidate duplicate windows that share a ``home``, with their ``start`` and ``data``."""

    def extract_anchors(df: DataFrame) -> DataFrame:
        anchor_fn = partial(
            _find_anchor_runs, min_bytes=min_bytes, anchor_bytes=anchor_bytes
        )
        return df.mapInArrow(
            anchor_fn, f"{KEY_SCHEMA}, origin long, key long, start long, end long"
        )

    def should_merge(prev: Column, run: Column) -> Column:
        return (run["start"] == prev["end"]) & (run["home"] == prev["home"])

    # The high bits identify the document, so all anchors of a shared passage get a ``home`` in the same document.
    section = expr(f"(origin + start) div {block_bytes // (4 * anchor_bytes)}")
    location = shiftleft(xxhash64(*KEY), 24).bitwiseXOR(section)
    # Materialize first, so the anchors' shuffle files are cleaned up before the texts are shuffled.
    runs = settled(
        find_duplicate_keys(segments, extract_anchors, location)
        .groupBy(*SEGMENT_KEY)
        .agg(
            merge_consecutive_spans(
                sort_array(collect_set(struct("start", "end", "home"))), should_merge
            ).alias("runs")
        )
    )
    joined = segments.dropDuplicates(list(SEGMENT_KEY)).join(
        runs.hint("merge"), list(SEGMENT_KEY)
    )
    return joined.select(*SEGMENT_KEY, "data", inline("runs")).selectExpr(
        *KEY,
        "home",
        "origin + start AS start",
        f"substring(data, start + 1, end - start + {min_bytes - 1}) AS data",
    )


def _find_duplicates_by_block(
    passages: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Return duplicate spans, flagged ``repeated``, and the unresolved spans of split groups with their ``data``."""
    group_sizes = settled(
        passages.groupBy("home").agg(
            (F.sum(length("data")) / block_bytes).alias("blocks")
        )
    )
    n_blocks = group_sizes.agg(ceil(F.sum("blocks"))).first()[0] or 1
    oversized_groups = group_sizes.filter("blocks > 1").select(
        "home", ceil("blocks").alias("n_parts")
    )
    salt = coalesce(pmod(xxhash64(*KEY, "start"), col("n_parts")), lit(0))
    block_id = (pmod(xxhash64("home"), lit(n_blocks)) + salt) % n_blocks
    with_blocks = passages.join(
        broadcast_if_small(oversized_groups), "home", "left"
    ).select(
        block_id.alias("block"),
        *KEY,
        "start",
        "data",
        isnotnull("n_parts").alias("is_split"),
    )
    return with_blocks.groupBy("block").applyInArrow(
        lambda table: _find_duplicate_windows(table, min_bytes),
        f"{KEY_SCHEMA}, start long, end long, repeated boolean, data binary",
    )


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor, with ``start`` and ``end`` relative to the segment."""
    for chunk in iter_chunks(batches, "data", HASH_BATCH_SIZE):
        data, offsets = get_bytes_and_offsets(chunk["data"])
        hashes = hash_byte_ngrams(data, anchor_bytes)
        anchors = reduce_sliding_windows(
            np.minimum, hashes, min_bytes - anchor_bytes + 1
        )
        starts, ends, row = _find_runs(
            anchors, valid_window_mask(offsets, min_bytes)[: len(anchors)], offsets
        )

        # In periodic text, a run extends past its anchor's first occurrence. Split it there to count it as a duplicate.
        anchor_bounds = np.append(
            np.flatnonzero(hashes[: len(anchors)] == anchors) + 1, len(anchors)
        )
        split_points = anchor_bounds[
            np.searchsorted(anchor_bounds, starts, side="right")
        ]
        needs_split = split_points < ends
        starts, row = np.append(starts, split_points[needs_split]), np.append(
            row, row[needs_split]
        )
        ends = np.append(np.minimum(split_points, ends), ends[needs_split])
        columns = {
            "key": anchors[starts].view(np.int64),
            "start": starts - offsets[row],
            "end": ends - offsets[row],
        }
        yield pa.record_batch(
            {name: chunk[name].to_numpy()[row] for name in SEGMENT_KEY} | columns
        )


def _find_duplicate_windows(passages: pa.Table, min_bytes: int) -> pa.Table:
    """Return the duplicate and unresolved spans in one block.

    Passages are concatenated in corpus order, so a window's first occurrence is the one with the smallest offset.
    """
    passages = passages.sort_by([(name, "ascending") for name in (*KEY, "start")])
    text, offsets = get_bytes_and_offsets(passages["data"].combine_chunks())
    is_window = valid_window_mask(offsets, min_bytes)
    suffix_array = build_suffix_array(text, min_bytes)
    suffix_array = suffix_array[is_window[suffix_array]]
    group_starts = np.flatnonzero(
        build_lcp_array(text, suffix_array, min_bytes) < min_bytes
    )
    is_duplicate = is_window.copy()
    is_duplicate[np.minimum.reduceat(suffix_array, group_starts)] = False

    in_split_group = is_window & np.repeat(
        passages["is_split"].to_numpy(), np.diff(offsets)
    )
    starts, ends, row = _find_runs(is_duplicate, is_duplicate | in_split_group, offsets)
    ends += min_bytes - 1
    shift = passages["start"].to_numpy()[row] - offsets[row]
    data = [
        None if is_duplicate[start] else text[start:end].tobytes()
        for start, end in zip(starts, ends)
    ]
    columns = {
        "start": starts + shift,
        "end": ends + shift,
        "repeated": is_duplicate[starts],
    }
    return pa.table(
        {name: passages[name].take(row) for name in KEY}
        | columns
        | {"data": pa.array(data, pa.binary())}
    )


def _find_runs(
    values: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and row index of each run of equal values where ``mask`` is true. Runs never cross rows."""
    starts = np.union1d(find_run_starts(values, mask), offsets[:-1])
    ends = np.append(starts[1:], len(values))
    starts, ends = starts[mask[starts]], ends[mask[starts]]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1
