"""Tests for block-max WAND search, checked against exhaustive scoring."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cashtide.llm import wand
from cashtide.llm.search import build_index, search
from cashtide.llm.wand import ShardSearcher
from tests.llm.corpus import create_documents, apply_random_edits, generate_text
from tests.support import sort_rows, collect_sorted_rows


def brute_force_search(
    records: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    term_freqs = [count_terms(text) for _, text in records]
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {
        term: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    results = []
    for query_id in dict(queries):
        query_terms = set().union(
            *[
                count_terms(text)
                for row_query_id, text in queries
                if row_query_id == query_id
            ]
        )
        scored = []
        for (doc_id, _), tf in zip(records, term_freqs):
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
            if matched_terms := query_terms & tf.keys():
                scored.append(
                    (
                        -math.fsum(
                            idf[t] * tf[t] * 2.2 / (tf[t] + length_norm)
                            for t in matched_terms
                        ),
                        doc_id,
                    )
                )
        results += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sort_rows(scored)[:k], 1)
        ]
    return [(*row[:3], pytest.approx(row[3], abs=1e-5)) for row in sort_rows(results)]


@pytest.mark.parametrize(
    ("shard_documents", "block_terms", "k"), [(5, 1000, 3), (1000, 10**6, 10)]
)
def test_results_match_brute_force(spark, shard_documents, block_terms, k):
    rng = random.Random(8)
    texts = [generate_text(rng, rng.choice([1, 10, 60, 300])) for _ in range(300)]
    texts += [
        apply_random_edits(rng, texts[0], 1),
        *["Tied, tied"] * 25,
        None,
        "",
        "...",
        generate_text(rng, 60_000),
    ]
    records = [*zip(rng.sample(range(1000), len(texts)), texts), (None, "tied tied")]
    records += [(None, "rare"), (5, "rare"), (5, "rare")]
    queries = [
        *records[::20],
        (-1, "tied"),
        (-2, None),
        (-3, "unknown"),
        (None, "RARE"),
        (-4, "ba"),
        (-4, "ko ba"),
    ]
    queries.append((-5, texts[-1]))
    index = build_index(create_documents(spark, records), shard_documents)
    result_df = search(
        index, create_documents(spark, queries, "query_id"), k, block_terms=block_terms
    )
    assert collect_sorted_rows(result_df) == brute_force_search(records, queries, k)


def make_shard_searcher(scores: np.ndarray, doc_ids: np.ndarray) -> ShardSearcher:
    """Build a searcher with one posting list per row of ``scores``. A zero omits the document from that list."""
    return ShardSearcher(
        doc_ids, (scores > 0).sum(axis=1), scores.nonzero()[1], scores[scores > 0]
    )


def test_pruning_skips_most_documents():
    rng = np.random.default_rng(9)
    term_probs = 1 / np.arange(1, 400) ** 0.7
    scores = (rng.random((len(term_probs), 4000)) < term_probs[:, None]) * rng.integers(
        500, 1000, (len(term_probs), 4000)
    )
    scores = (scores * (0.1 - np.log(term_probs))[:, None]).astype(np.int64)
    searcher = make_shard_searcher(scores, np.arange(4000))
    queries = [
        np.flatnonzero(rng.random(len(term_probs)) < term_probs) for _ in range(20)
    ]
    hits = searcher.top(queries, 10, np.ones(len(queries), np.int64))
    for query_idx, term_ids in enumerate(queries):
        doc_ids = hits["doc_id"][hits["query"] == query_idx]
        assert (
            doc_ids.tolist()
            == np.argsort(-scores[term_ids].sum(axis=0), kind="stable")[:10].tolist()
        )
    assert searcher.n_scored < 0.05 * 20 * 4000


@pytest.mark.parametrize("work_cells", [1, 500, wand.WORK_CELLS])
@pytest.mark.parametrize("least_score", [1, 2**55])
def test_thresholds_and_ties_are_exact_for_any_batch_size(
    monkeypatch, work_cells, least_score
):
    monkeypatch.setattr(wand, "WORK_CELLS", work_cells)
    rng = np.random.default_rng(10)
    for n_docs, n_terms, k in product([1, 9, 200], [0, 1, 30], [1, 10]):
        has_posting = rng.random((n_terms, n_docs)) < rng.random((n_terms, 1)) ** 3
        scores, doc_ids = has_posting * (
            least_score + rng.integers(0, 3, has_posting.shape)
        ), rng.permutation(n_docs)
        queries = [
            np.flatnonzero(rng.random(n_terms) < rng.random()) for _ in range(12)
        ]
        scores_by_query = [scores[term_ids].sum(axis=0) for term_ids in queries]
        thresholds = np.array(
            [
                max(rng.choice(doc_scores) * rng.integers(2), 1)
                for doc_scores in scores_by_query
            ]
        )
        expected = [
            (query_idx, doc_ids[doc_idx], doc_scores[doc_idx])
            for query_idx, doc_scores in enumerate(scores_by_query)
            for doc_idx in np.lexsort((doc_ids, -doc_scores))[:k]
            if doc_scores[doc_idx] >= thresholds[query_idx]
        ]
        assert (
            make_shard_searcher(scores, doc_ids).top(queries, k, thresholds).tolist()
            == expected
        )


@pytest.mark.parametrize(
    ("records", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_or_null_input_returns_no_results(spark, records, queries):
    assert (
        collect_sorted_rows(
            search(
                build_index(create_documents(spark, records)),
                create_documents(spark, queries, "query_id"),
            )
        )
        == []
    )
