"""Test the parity-sketch join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_clusters
from cashtide.llm.parity_sketches import (
    SimilarityConfig,
    build_bit_sketches,
    build_shingle_sets,
    build_sketch_cells,
)
from tests.llm.corpus import create_documents, apply_random_edits, generate_text
from tests.support import sort_rows, collect_sorted_rows


def get_shingles(text: str | None, n: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_clusters(
    records: list[tuple], n: int = 5, min_percent: int = 80
) -> list[tuple]:
    sets = [get_shingles(text, n) for _, text in records]
    labels = list(range(len(records)))
    for a, b in combinations(range(len(records)), 2):
        if (
            labels[a] != labels[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
        ):
            old_label, new_label = labels[b], labels[a]
            labels = [new_label if label == old_label else label for label in labels]
    min_ids = dict(reversed(sort_rows(zip(labels, [doc_id for doc_id, _ in records]))))
    return sort_rows(
        (doc_id, len(shingles), min_ids[label])
        for (doc_id, _), shingles, label in zip(records, sets, labels)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAéÉ\0 \t\n\x0b\x1c\xa0", max_size=60), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_set_sizes_match_reference_tokenization(texts, n):
    assert build_shingle_sets(pa.array(texts), n)[1].tolist() == [
        len(get_shingles(text, n)) for text in texts
    ]


@pytest.mark.parametrize("percent", [40, 80, 95, 100])
def test_sets_at_threshold_share_more_cells_than_can_be_pruned(percent):
    rng = np.random.default_rng(3)
    config = SimilarityConfig(min_percent=percent)
    for n_shared in [*range(1, 400), 5000]:
        n_unshared = n_shared * (100 - percent) // percent
        shared, unshared = np.split(
            rng.integers(0, 2**64, n_shared + n_unshared, np.uint64), [n_shared]
        )
        for split_index in (0, n_unshared // 2):
            sets = [
                np.sort(np.concatenate([shared, exclusive]))
                for exclusive in np.split(unshared, [split_index])
            ]
            shingles, sizes = np.concatenate(sets), np.array(
                [len(shingle_set) for shingle_set in sets]
            )
            cells = build_sketch_cells(shingles, sizes, config)
            row_masks = [
                (cells["row"] == row) & (cells["band"] == config.band(sizes).min())
                for row in (0, 1)
            ]
            n_common_cells = len(
                np.intersect1d(*[cells["key"][mask] for mask in row_masks])
            )
            assert n_common_cells > max(cells["n_spare"][mask][0] for mask in row_masks)
            sketch_a, sketch_b = build_bit_sketches(shingles.view(np.int64), sizes)
            assert np.bitwise_count(sketch_a ^ sketch_b).sum() <= n_unshared


def test_clusters_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        generate_text(rng, rng.choice([1, 3, 5, 9, 40, 75, 85, 160, 330]))
        for _ in range(60)
    ]
    texts += [
        apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 200))
        for text in rng.choices(texts, k=200)
    ]
    chain = [generate_text(rng, 100)]
    long_text = generate_text(rng, 30_000)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    # A Jaccard similarity of 4/5 is exactly at the threshold; 4/6 is below it.
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "a b c d e f g h",
        "a b c d e f g h i j",
    ]
    texts += [
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 300),
        "Two WORDS",
        "two\twords\n",
        "",
        "",
        " ",
        None,
        None,
    ]
    records = [
        *zip(rng.sample(range(-50, 1000), len(texts)), texts),
        (None, chain[0]),
        (None, "only this"),
    ]
    records += [
        (2000, "one id"),
        (2000, "two texts"),
        (2001, "two texts"),
        (2001, "two texts"),
    ]
    clusters_df = find_near_duplicate_clusters(create_documents(spark, records))
    assert collect_sorted_rows(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(records)


def test_clusters_exceeding_block_size_match_brute_force(
    spark, nothing_fits_a_broadcast
):
    rng = random.Random(5)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 9)) for _ in range(250)
    ] + [generate_text(rng, 30)] * 100
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(8, 40))}" for _ in range(100)
    ]
    records = list(enumerate(rng.sample(texts, len(texts))))
    clusters_df = find_near_duplicate_clusters(
        create_documents(spark, records),
        shingle_words=3,
        min_percent=75,
        block_shingles=2048,
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(records, 3, 75)


def test_keeps_one_unmodified_row_per_cluster(spark):
    docs = create_documents(
        spark,
        [
            (3, "a b"),
            (2, "A b"),
            (2, "A b"),
            (None, "a  b"),
            (4, None),
            (5, None),
            (None, "c"),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        create_documents(spark, [(2, "A b"), (4, None), (5, None), (None, "c")])
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_clusters(create_documents(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="min_percent"):
        find_near_duplicate_clusters(create_documents(spark, []), min_percent=0)
