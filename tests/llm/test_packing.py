"""Tests for minimum bin slack packing against brute force, and for token ID round trips through packed sequences."""

import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cashtide.llm import tokens
from cashtide.llm.packing import (
    solve_subset_sum,
    find_min_slack_patterns,
    pack_documents,
    pack_pieces,
)
from tests.llm.corpus import create_documents, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

# Edge cases that are most likely to expose splitting bugs in byte-level tokenization.
TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\n\t\r\0\x1c\x7f\x85\xa0\u1680\u2003\u3000'sdT1.<|é字😀",
    "'ll",
    " the",
    "<|endoftext|>",
]

length_histograms = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4)


def total(pattern: dict[int, int]) -> int:
    return sum(length * count for length, count in pattern.items())


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(length_histograms, st.integers(0, 100))
def test_subset_sum_is_optimal(counts, capacity):
    subset = solve_subset_sum(counts, capacity)
    subset_sums = (
        total(dict(zip(counts, subset_counts)))
        for subset_counts in product(*[range(count + 1) for count in counts.values()])
    )
    assert total(subset) == max(value for value in subset_sums if value <= capacity)
    assert Counter(subset) <= Counter(counts)


@given(length_histograms)
def test_patterns_use_every_piece_once(counts):
    patterns = [
        Counter(pattern)
        for pattern, repeats in find_min_slack_patterns(counts, 30)
        for _ in range(repeats)
    ]
    assert sum(patterns, Counter()) == counts
    assert all(total(pattern) <= 30 for pattern in patterns)


def test_min_slack_uses_fewer_sequences_than_first_fit():
    assert list(find_min_slack_patterns({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_sequences_round_trip_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "ENCODED_AT_ONCE", 3000)
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 10_000)
    rng = random.Random(10)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3000)
    ] + [None, generate_text(rng, 30_000)]
    docs = create_documents(spark, enumerate(texts))
    sequences = pack_documents(
        docs, tokenizer_path(name), end_id=1, capacity=64
    ).collect()
    actual = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 64
        for piece in sequence.pieces:
            actual[piece.doc_id].update(
                enumerate(ids[piece.offset : piece.offset + piece.length], piece.start)
            )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert actual == {
        doc_id: dict(enumerate(ids)) for doc_id, ids in enumerate(expected)
    }
    assert (
        sum(sequence.n_tokens for sequence in sequences)
        == sum(map(len, expected))
        > 0.995 * 64 * len(sequences)
    )


def test_every_row_is_tokenized(spark):
    pieces = tokens.tokenize_pieces(
        create_documents(spark, [(None, ""), (1, None), (1, None)]),
        tokenizer_path(),
        1,
        8,
    )
    assert collect_sorted_rows(pieces) == [
        (doc_id, 0, 1, 1, b"\1\0\0\0") for doc_id in (1, 1, None)
    ]


def test_pools_have_disjoint_sequences_with_contiguous_offsets(spark):
    lengths = [*random.Random(11).choices(range(1, 101), k=1000), *[7] * 500, None, 0]
    pieces = with_conflicting_columns(make_df(spark, length=lengths, offset=lengths))
    packed_df = pack_pieces(pieces, capacity=100, pool_pieces=200)
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == collect_sorted_rows(pieces.drop("offset"))
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.filter("length > 0"), "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 100


def test_handles_empty_table_and_rejects_oversized_piece(spark):
    assert (
        collect_sorted_rows(
            pack_documents(create_documents(spark, []), tokenizer_path(), end_id=1)
        )
        == []
    )
    with pytest.raises(ValueError, match="outside 0 to 10"):
        pack_pieces(make_df(spark, length=[11]), capacity=10)
