"""Exact BM25 top-k search over a sharded inverted index.

Shards are built within the input partitions, so no text is shuffled. Document frequencies and the average document
length are computed over the whole corpus, so scores are comparable across shards and merging them is exact. Every
query block is evaluated against every shard. Shards are searched in rounds of increasing size, and each query's
current k-th score is its initial threshold in the next round, so later shards prune more and return few rows.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    inline,
    lit,
    log1p,
    nullif,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from cashtide.llm.arrays import (
    iter_chunks,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from cashtide.llm.documents import NULL_ID_SENTINEL, id_key, select_keyed_text
from cashtide.llm.hashing import SPLIT_AT_PUNCTUATION, hash_words
from cashtide.llm.shuffles import join_split, settled
from cashtide.llm.wand import PLACE_BITS, SCORE_UNIT, Bm25, ShardSearcher

# These limits bound per-task memory and do not affect results.
SHARD_POSTINGS = 2**21
SHARD_DOCUMENTS = 2**PLACE_BITS
QUERY_BLOCK_TERMS = 2**19
WAVE_GROWTH = 8

SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<long>, list_lengths array<long>, "
    "places binary, counts binary"
)


def build_index(docs: DataFrame, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Build a full-text inverted index with one row per shard. The index can be persisted and extended with a union.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every row is indexed as a
    document, including duplicates and rows with a null id. Documents with null or empty text count toward the corpus
    statistics but never match. Other columns are ignored, and empty input produces no shards.
    """
    if not 0 < shard_documents <= SHARD_DOCUMENTS:
        raise ValueError(f"shard_documents must be from 1 to {SHARD_DOCUMENTS}")
    texts = select_keyed_text(docs).select("id_key", "text")
    shards = texts.mapInArrow(
        partial(_build_shards, shard_documents=shard_documents), SHARD_SCHEMA
    )
    return settled(
        shards.withColumn(
            "turn", pmod(xxhash64("doc_ids", "lengths"), lit(2**32)) / 2**32
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = QUERY_BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` must have ``query_id`` and ``text`` columns; other columns are ignored. Rows with the same id, including
    null, are merged into one query with all their terms. Queries may be of any length.

    Each distinct query term counts once, with idf = ln(1 + (N - df + 0.5) / (df + 0.5)). Ranks start at 1, and ties are
    broken by ascending id, nulls last. Only documents that contain a query term match, so a null or empty query returns
    no rows. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    agg_exprs = (
        "count(*)",
        "sum(size(lengths))",
        "sum(aggregate(lengths, 0L, (total, n) -> total + n))",
    )
    n_shards, n_docs, n_words = (
        total or 1 for total in index.selectExpr(*agg_exprs).first()
    )
    query_idf = settled(_compute_query_idf(queries, index, n_docs))
    n_blocks = math.ceil(
        (query_idf.agg(F.sum(size("terms"))).first()[0] or 1) / block_terms
    )
    search_fn = partial(_search_shards, k=k, bm25=Bm25(n_words / n_docs, k1, b))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )

    top_k = None
    round_bounds = [
        0,
        *(
            WAVE_GROWTH**-power
            for power in range(int(math.log(n_shards, WAVE_GROWTH)), -1, -1)
        ),
    ]
    for lower, upper in pairwise(round_bounds):
        shards = index.filter((col("turn") >= lower) & (col("turn") < upper))
        pairs = shards.join(
            settled(_build_query_blocks(query_idf, top_k, k, n_blocks)).hint(
                "shuffle_replicate_nl"
            )
        )
        hits = pairs.mapInArrow(search_fn, "query_id long, doc_id long, score long")
        hits = hits if top_k is None else hits.union(top_k.drop("rank"))
        top_k = settled(hits.withColumn("rank", rank).filter(col("rank") <= k))
    query_id, doc_id = (
        nullif(col(name), lit(NULL_ID_SENTINEL)).alias(name)
        for name in ("query_id", "doc_id")
    )
    return top_k.select(
        query_id, "rank", doc_id, (col("score") * SCORE_UNIT).alias("score")
    )


def _compute_query_idf(queries: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """Return each query's ``terms`` that occur in the corpus, with their corpus-wide ``idf``."""
    texts = queries.select(
        id_key("query_id").alias("query_id"), coalesce("text", lit("")).alias("text")
    )
    terms = texts.mapInArrow(_extract_query_terms, "query_id long, term long")
    doc_freq = F.sum("list_lengths")
    term_idf = (
        index.select(inline(arrays_zip("terms", "list_lengths")))
        .groupBy(col("terms").alias("term"))
        .agg(log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"))
    )
    distinct_terms = collect_set(struct("term", "idf"))
    terms_by_query = (
        join_split(terms, term_idf, ["term"])
        .groupBy("query_id")
        .agg(distinct_terms.alias("own"))
    )
    return terms_by_query.selectExpr("query_id", "own.term AS terms", "own.idf AS idf")


def _build_query_blocks(
    query_idf: DataFrame, top_k: DataFrame | None, k: int, n_blocks: int
) -> DataFrame:
    """Return one row per block of ``queries``, each query with the score ``threshold`` needed to enter its top k."""
    if top_k is None:
        query_idf = query_idf.withColumn("score", lit(None).cast("long"))
    else:
        query_idf = query_idf.join(top_k.filter(col("rank") == k), "query_id", "left")
    query = struct(
        "query_id", "terms", "idf", coalesce("score", lit(1)).alias("threshold")
    )
    blocks = query_idf.groupBy(pmod(xxhash64("query_id"), lit(n_blocks)))
    return blocks.agg(collect_list(query).alias("queries")).select("queries")


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the distinct terms, term frequencies, distinct term count and word count of each text."""
    words, offsets = hash_words(texts, SPLIT_AT_PUNCTUATION)
    for start, end in pairwise(offsets.tolist()):
        words[start:end].sort()
    starts = find_run_starts(words, np.repeat(np.arange(len(texts)), np.diff(offsets)))
    term_freqs = np.diff(starts, append=len(words)).astype("<u4")
    return (
        words[starts].view(np.int64),
        term_freqs,
        np.diff(np.searchsorted(starts, offsets)),
        np.diff(offsets),
    )


def _extract_query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        terms, _, n_terms, _ = _count_terms(chunk["text"])
        yield pa.record_batch(
            {
                "query_id": np.repeat(chunk["query_id"].to_numpy(), n_terms),
                "term": terms,
            }
        )


def _build_shards(
    batches: Iterable[pa.RecordBatch], shard_documents: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_docs, n_postings = [], 0, 0
    for chunk in iter_chunks(batches):
        for offset in range(0, len(chunk), shard_documents):
            rows = chunk.slice(offset, shard_documents)
            if n_docs + len(rows) > shard_documents or n_postings >= SHARD_POSTINGS:
                yield _build_inverted_shard(*map(np.concatenate, zip(*buffer)))
                buffer, n_docs, n_postings = [], 0, 0
            terms, *counts = _count_terms(rows["text"])
            buffer.append((rows["id_key"].to_numpy().copy(), terms, *counts))
            n_docs = n_docs + len(rows)
            n_postings = n_postings + len(terms)
    if buffer:
        yield _build_inverted_shard(*map(np.concatenate, zip(*buffer)))


def _build_inverted_shard(
    doc_ids: np.ndarray,
    terms: np.ndarray,
    term_freqs: np.ndarray,
    n_terms: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    """Build one shard. Documents are sorted by length to keep a block's scores similar and block-max bounds tight."""
    by_length = np.argsort(lengths, kind="stable")
    order = concat_ranges(lengths_to_offsets(n_terms)[by_length], n_terms[by_length])
    doc_indices = np.repeat(np.arange(len(doc_ids)).astype("<u2"), n_terms[by_length])
    by_term = np.argsort(terms[order], kind="stable")
    order = order[by_term]
    doc_indices = doc_indices[by_term]
    starts = find_run_starts(terms[order])
    arrays = {
        "doc_ids": doc_ids[by_length],
        "lengths": lengths[by_length],
        "terms": terms[order[starts]],
        "list_lengths": np.diff(starts, append=len(terms)),
    }
    postings = {
        "places": [doc_indices.tobytes()],
        "counts": [term_freqs[order].tobytes()],
    }
    return pa.record_batch(
        {
            name: build_list_array(values, [len(values)])
            for name, values in arrays.items()
        }
        | postings
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, bm25: Bm25
) -> Iterator[pa.RecordBatch]:
    """Evaluate each row's query block against its shard."""
    for batch in batches:
        for row in range(len(batch)):
            shard = {name: batch[name][row] for name in batch.column_names}
            queries = batch["queries"][row].values
            vocabulary = shard["terms"].values
            terms = queries.field("terms")
            term_indices = (
                pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy()
            )
            matched = np.flatnonzero(term_indices >= 0)
            idf = np.zeros(len(vocabulary))
            idf[term_indices[matched]] = (
                queries.field("idf").flatten().to_numpy()[matched]
            )
            searcher = _build_searcher(shard, idf, bm25)

            query_offsets = np.searchsorted(
                matched, lengths_to_offsets(terms.value_lengths().to_numpy())
            )
            posting_list_ids = np.split(
                (np.cumsum(idf > 0) - 1)[term_indices[matched]], query_offsets[1:-1]
            )
            hits = searcher.top(
                posting_list_ids, k, queries.field("threshold").to_numpy()
            )
            query_ids = queries.field("query_id").take(hits["query"])
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "doc_id": hits["doc_id"],
                    "score": hits["score"],
                }
            )


def _build_searcher(
    shard: dict[str, pa.Scalar], idf: np.ndarray, bm25: Bm25
) -> ShardSearcher:
    """Build a searcher over only the posting lists of queried terms, which are those with a positive ``idf``."""
    doc_ids, lengths, list_lengths = (
        shard[name].values.to_numpy() for name in ("doc_ids", "lengths", "list_lengths")
    )
    is_queried = np.repeat(idf > 0, list_lengths)
    doc_indices = np.frombuffer(shard["places"].as_buffer(), "<u2")[is_queried]
    term_freqs = np.frombuffer(shard["counts"].as_buffer(), "<u4")[is_queried]
    idf, list_lengths = idf[idf > 0], list_lengths[idf > 0]
    scores = bm25.scores(np.repeat(idf, list_lengths), term_freqs, lengths[doc_indices])
    return ShardSearcher(doc_ids, list_lengths, doc_indices, scores)
