"""Tests for suffix arrays against sorted slices, and for substring deduplication against a brute-force window scan."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm.suffix_array import build_lcp_array, build_suffix_array
from cashtide.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import create_documents, apply_random_edits, generate_text
from tests.support import sort_rows, collect_sorted_rows


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 2, 255]), min_size=1, max_size=80),
    st.integers(1, 30),
)
def test_suffix_array_is_sorted_and_lcp_matches_brute_force(values, depth):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [
        bytes(values[start : start + depth]).ljust(depth, b"\0")
        for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(values)))
    assert prefixes == sorted(prefixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == [0, *lcp_lengths]


def brute_force_suffix_dedup(records: list[tuple], min_bytes: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sort_rows(set(records)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            deduplicated,
        )
    return sort_rows(results[record] for record in records)


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(5, 300)) for _ in range(30)]
    long_text = generate_text(rng, 40_000)
    digits = "".join(rng.choices("0123456789", k=100))
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 5)) for _ in range(30)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 9),
        "x" * 150_000,
        "ab" * 70,
        "",
        None,
        texts[3] * 2,
    ]
    # Edge cases: exactly one window, one byte short, a window spanning two documents, and a split multibyte character.
    texts += [
        digits,
        f"<{digits}>",
        f"[{digits[:99]}]",
        digits[:50],
        digits[50:],
        f"{digits}é",
        f"{digits}è",
    ]
    records = [
        *zip(rng.sample(range(-20, 200), len(texts)), texts),
        (None, texts[0]),
        *[(500, generate_text(rng, 50))] * 3,
    ]
    result_df = remove_duplicate_substrings(create_documents(spark, records))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_bytes", "removed", "kept"
    ) == brute_force_suffix_dedup(records, 100)


def test_deduplication_is_exact_when_groups_exceed_block_size(
    spark, nothing_fits_a_broadcast
):
    rng = random.Random(2)
    duplicated_text = generate_text(rng, 30)
    shared_line = generate_text(rng, 3)
    texts = [duplicated_text] * 150 + [
        apply_random_edits(rng, duplicated_text, 1) for _ in range(100)
    ]
    texts += [
        f"{generate_text(rng, 4)} {shared_line} {generate_text(rng, 4)}"
        for _ in range(300)
    ]
    records = list(enumerate(rng.sample(texts, len(texts))))
    result_df = remove_duplicate_substrings(
        create_documents(spark, records), min_bytes=24, block_bytes=2048
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_bytes", "removed", "kept"
    ) == brute_force_suffix_dedup(records, 24)


def test_texts_with_same_id_keep_one_copy_of_shared_substring(spark):
    result_df = remove_duplicate_substrings(
        create_documents(spark, [(1, "a-shared"), (1, "b+shared")]), min_bytes=6
    )
    assert collect_sorted_rows(result_df, "kept") in (
        [(b"a-",), (b"b+shared",)],
        [(b"a-shared",), (b"b+",)],
    )


def test_handles_empty_table_and_rejects_invalid_min_bytes(spark):
    assert (
        collect_sorted_rows(remove_duplicate_substrings(create_documents(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(create_documents(spark, []), min_bytes=0)
