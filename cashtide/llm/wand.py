"""Top-k search of one index shard with block-max WAND.

The method is from Broder et al., "Efficient Query Evaluation Using a Two-Level Retrieval Process" (2003), and Ding and
Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). A document is a *pivot* if the upper bounds of
the posting lists whose cursors have not passed it reach the threshold, the k-th best score so far. Each pivot is then
checked against its block-max bound, and the lagging cursors advance to score it only if it is still competitive.

WAND does not specify which cursor to advance first. Here short lists always lead and long ones lag, so each step can
be vectorized across documents and queries. Long lists hold most postings, and are read only at the pivots that pass
both checks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cashtide.llm.arrays import lengths_to_offsets, concat_ranges

PLACE_BITS = 16
BLOCK_DOCUMENTS = 4
# A posting list is long if it contains at least this fraction of the shard's documents.
LONG_LIST_SHARE = 0.125
# Scores are fixed-point integers in this unit, so sums are order-independent and ties are exact across shards.
SCORE_UNIT = 2.0**-32
# Maxima are summed as floats, so scale them by this factor to keep rounding from underestimating an upper bound.
ROUNDING_MARGIN = 1 + 2.0**-20
# Queries are batched so that each work array has about this many elements.
WORK_CELLS = 2**17

POSTING = np.dtype([("place", f"uint{PLACE_BITS}"), ("score", np.int64)])
HIT = np.dtype([("query", np.int64), ("doc_id", np.int64), ("score", np.int64)])


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters and the corpus-wide mean document length."""

    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def scores(
        self, idf: np.ndarray, counts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return fixed-point BM25 term scores for the given term frequencies and document lengths."""
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return np.ceil(
            idf * counts * (self.k1 + 1) / (counts + length_norm) / SCORE_UNIT
        ).astype(np.int64)


class ShardSearcher:
    """Searches a shard's scored posting lists. A document's ``place`` is its index in ``doc_ids``."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        list_lengths: np.ndarray,
        places: np.ndarray,
        scores: np.ndarray,
    ):
        self.doc_ids = doc_ids
        self.n_scored = 0
        # Store each list as one binary value so Arrow can copy lists in bulk without decoding their postings.
        offsets = lengths_to_offsets(list_lengths)
        postings = np.rec.fromarrays([places, scores], POSTING)
        buffers = [
            None,
            pa.py_buffer(offsets * POSTING.itemsize),
            pa.py_buffer(postings),
        ]
        self.postings = pa.Array.from_buffers(
            pa.large_binary(), len(list_lengths), buffers
        )

        # Store long lists densely by document index, so advancing a cursor to a pivot is a single lookup.
        long_lists = np.flatnonzero(list_lengths >= LONG_LIST_SHARE * len(doc_ids))
        self.long_column = np.full(len(list_lengths), -1)
        self.long_column[long_lists] = np.arange(len(long_lists))
        n_blocks = -(-len(doc_ids) // BLOCK_DOCUMENTS)
        self.by_place = np.zeros(
            (n_blocks * BLOCK_DOCUMENTS, len(long_lists)), np.int64
        )
        posting_indices = concat_ranges(offsets[long_lists], list_lengths[long_lists])
        self.by_place[
            places[posting_indices],
            np.repeat(np.arange(len(long_lists)), list_lengths[long_lists]),
        ] = scores[posting_indices]
        self.block_max = (
            self.by_place.reshape(n_blocks, BLOCK_DOCUMENTS, len(long_lists)).max(
                axis=1
            )
            * ROUNDING_MARGIN
        )
        self.list_max = self.block_max.max(axis=0)

    def top(
        self, queries: list[np.ndarray], k: int, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return ``HIT`` records for the top ``k`` documents that reach each query's threshold.

        Each query is an array of posting list indices.
        """
        hits = []
        for batch in _slice_rows(len(queries), max(self.by_place.shape)):
            hits.append(self._top(queries[batch], k, thresholds[batch].copy()))
            hits[-1]["query"] += batch.start
        return np.concatenate(hits)

    def _top(
        self, queries: list[np.ndarray], k: int, thresholds: np.ndarray
    ) -> np.ndarray:
        partial_scores, lagging_mask = self._read_leading(queries)
        if len(self.doc_ids) >= k and (is_unset := thresholds <= 1).any():
            # Lagging lists can only increase a score, so the k-th best partial score is a safe initial threshold.
            thresholds[is_unset] = np.maximum(
                np.partition(partial_scores[is_unset], -k)[:, -k], 1
            )
        pivots, upper_bounds = self._competing_pivots(
            partial_scores, lagging_mask, thresholds
        )
        query, place = np.divmod(pivots, len(self.by_place))

        # Score the pivots with the highest upper bounds first, since they raise the threshold for the rest.
        pending = np.lexsort((-upper_bounds, query))
        hits, batch_size = np.empty(0, HIT), 4 * k
        while len(pending):
            in_batch = _rank_within_groups(query[pending]) < batch_size
            batch = pending[in_batch]
            pending = pending[~in_batch]
            scored = np.empty(len(batch), HIT)
            scored["query"], scored["doc_id"] = query[batch], self.doc_ids[place[batch]]
            scored["score"] = partial_scores.take(pivots[batch]) + self._read_lagging(
                lagging_mask, query[batch], place[batch]
            )
            hits = np.concatenate(
                [hits, scored[scored["score"] >= thresholds[scored["query"]]]]
            )
            hits = hits[np.lexsort((hits["doc_id"], -hits["score"], hits["query"]))]
            ranks = _rank_within_groups(hits["query"])
            hits, kth_hits = hits[ranks < k], hits[ranks == k - 1]
            thresholds[kth_hits["query"]] = kth_hits["score"]
            pending = pending[upper_bounds[pending] >= thresholds[query[pending]]]
            batch_size = 4 * batch_size
        return hits

    def _read_leading(self, queries: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's partial document scores from its short lists, and a mask of its long lists."""
        partial_scores = np.zeros((len(queries), len(self.by_place)), np.int64)
        lagging_mask = np.zeros((len(queries), len(self.list_max)), bool)
        for row, list_indices in enumerate(queries):
            columns = self.long_column[list_indices]
            lagging_mask[row, columns[columns >= 0]] = True
            leading = np.frombuffer(
                self.postings.take(list_indices[columns < 0]).buffers()[-1], POSTING
            )
            # NumPy's fast scatter-add needs its built-in dtype objects, which unpickled structured dtype fields lack.
            np.add.at(
                partial_scores[row],
                leading["place"].astype(np.intp),
                leading["score"].astype(np.int64),
            )
        return partial_scores, lagging_mask

    def _competing_pivots(
        self,
        partial_scores: np.ndarray,
        lagging_mask: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat indices into ``partial_scores`` that pass both pruning checks, and their block-max bounds."""
        is_pivot = (
            partial_scores
            >= (thresholds - (lagging_mask @ self.list_max).astype(np.int64))[:, None]
        )
        is_pivot[:, len(self.doc_ids) :] = False
        pivots = np.flatnonzero(is_pivot)
        upper_bounds = partial_scores.take(pivots) + (
            lagging_mask @ self.block_max.T
        ).take(pivots // BLOCK_DOCUMENTS).astype(np.int64)
        is_competitive = upper_bounds >= thresholds.take(pivots // len(self.by_place))
        return pivots[is_competitive], upper_bounds[is_competitive]

    def _read_lagging(
        self, lagging_mask: np.ndarray, query: np.ndarray, place: np.ndarray
    ) -> np.ndarray:
        """Return the score contribution of the long lists for each (``query``, ``place``) pair."""
        self.n_scored += len(place)
        batches = _slice_rows(len(place), len(self.list_max))
        return np.concatenate(
            [
                np.vecdot(self.by_place[place[batch]], lagging_mask[query[batch]])
                for batch in batches
            ]
        )


def _slice_rows(n_rows: int, width: int) -> list[slice]:
    """Split ``n_rows`` rows of the given width into slices of about ``WORK_CELLS`` elements."""
    batch_size = WORK_CELLS // (width + 1) + 1
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each row's zero-based rank within its group. ``groups`` must be sorted."""
    return concat_ranges(0, np.bincount(groups))
