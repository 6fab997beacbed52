"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from cashtide.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import create_documents, generate_text
from tests.support import sort_rows, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(records: list[tuple], items: list[tuple]) -> list[tuple]:
    items_by_window = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            items_by_window.setdefault(words[start : start + 13], set()).add(item_id)
    results = []
    for doc_id, text in records:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, items_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := items_by_window.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(map(str, matched_ids)),
                20 * len(hits) >= len(words) > 0,
            )
        )
    return sort_rows(results)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(6)
    texts = [
        generate_text(rng, n_words)
        for n_words in (2, 5, 8, 12, 13, 14, 20, 40, 40, 200, 30)
    ]
    items = [
        *enumerate(texts),
        (11, texts[7]),
        (11, texts[7]),
        (None, generate_text(rng, 20)),
        (12, None),
        (13, "?!"),
    ]
    items += [(14, "la " * 15), (15, "solitary")]
    records = [
        (None, items[13][1]),
        (900, None),
        (901, ""),
        (902, "la " * 12),
        *[(903, "La, " * 3000)] * 2,
    ]
    records += [
        (904, f"{texts[4]} {'pad ' * 247}"),
        (904, f"{texts[4]} {'pad ' * 248}"),
        (905, "Solitary"),
    ]
    records.append((906, f"{generate_text(rng, 60_000)} {texts[10]}"))
    for doc_id in range(300):
        words = rng.choice(texts).split()
        excerpt = rng.choice([" ", ", ", "\n-"]).join(
            words[rng.randint(0, 3) :][: rng.choice([8, 12, 13, 14, 30])]
        )
        records.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(rng, rng.choice([0, 3, 200])),
                        excerpt,
                        generate_text(rng, rng.randint(0, 2)),
                    ]
                ),
            )
        )
    return records, items


@pytest.mark.parametrize("gram", [2, 8, 13])
def test_contamination_matches_brute_force(spark, planted, gram):
    records, items = planted
    result_df = find_contamination(
        create_documents(spark, records),
        create_documents(spark, items, "item_id"),
        gram=gram,
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_contamination(
        records, items
    )


def test_handles_benchmark_too_large_to_broadcast(
    spark, planted, nothing_fits_a_broadcast
):
    records, items = planted
    result_df = find_contamination(
        create_documents(spark, records), create_documents(spark, items, "item_id")
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_contamination(
        records, items
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "another text"), (None, None), (2, f"the question {'pad ' * 39}")]
    docs = create_documents(
        spark, [*clean_rows, (1, "The question?"), (None, "the question")]
    )
    result_df = drop_contaminated(
        docs, create_documents(spark, [(0, "the question")], "item_id")
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        create_documents(spark, clean_rows)
    )


def test_handles_empty_inputs(spark):
    assert (
        collect_sorted_rows(
            find_contamination(
                create_documents(spark, []),
                create_documents(spark, [(1, "a")], "item_id"),
            )
        )
        == []
    )
    result_df = find_contamination(
        create_documents(spark, [(1, "a")]), create_documents(spark, [], "item_id")
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS, "spans") == [
        (1, 1, 0, [], False, [])
    ]
