"""Tests for the license scan, checked against brute-force template containment over sliding windows."""

import random

import pytest
from pyspark.sql.functions import lit

from cashtide.llm.license_scan import ROWS_PER_BAND, required_band_count, scan_licenses
from cashtide.llm.license_templates import (
    PHRASES,
    RIGHTS_RESERVED,
    get_standard_phrases,
)
from tests.llm.corpus import (
    create_documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted_rows

GPL_NOTICE_FRAGMENT = "General Public License as published by the Free Software Foundation; either version 3"
LGPL_NOTICE = f"GNU Lesser {GPL_NOTICE_FRAGMENT} of the License"
REWORDED_NOTICE = f"GNU {GPL_NOTICE_FRAGMENT}, or (at your option) any later version"


def get_shingles(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:]))


def max_containment(template: str, text: str, window_ratio: float) -> float:
    """Return the maximum shingle containment over all windows ``window_ratio`` times the template length."""
    template_shingles = get_shingles(template.lower().split())
    words = text.lower().split()
    window_size = int(window_ratio * (len(template.split()) - 2)) + 2
    if not template_shingles & get_shingles(words):
        return 0
    return max(
        len(template_shingles & get_shingles(words[start : start + window_size]))
        for start in range(len(words))
    ) / len(template_shingles)


def test_standard_notices_match_only_their_own_license(spark):
    rng = random.Random(13)
    cases = [
        (
            f"{generate_text(rng, rng.randint(0, 70))} {text}. {generate_text(rng, 5)}",
            [name],
        )
        for name, text in get_standard_phrases()
    ]
    cases += [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            "ALL RIGHTS RESERVED; released under the\nMIT license",
            [RIGHTS_RESERVED, "MIT"],
        ),
        (PHRASES["MIT"][-1].replace("any person", "any such person"), ["MIT"]),
        (f"{generate_text(rng, 100_000)} CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("all rights reserved " * 5000, [RIGHTS_RESERVED]),
        *[
            (text, [])
            for text in (
                None,
                "",
                "MIT",
                "all rights were reserved for the general public",
            )
        ],
    ]
    records = [(doc_id, *case) for doc_id, case in enumerate(cases)] + [
        (None, *cases[0]),
        (0, *cases[0]),
        (0, "", []),
    ]
    result_df = scan_licenses(create_documents(spark, records))
    assert collect_sorted_rows(result_df, "doc_id", "matches.license") == sort_rows(
        (doc_id, licenses) for doc_id, _, licenses in records
    )


def assert_notices_detected(spark, notices: list[tuple], gaps: tuple[int, ...]) -> None:
    """Assert that each ``(text, matched word count, license, containment)`` notice is found at every window offset."""
    rng, texts, expected = random.Random(16), [], []
    for gap in gaps:
        for offset in range(32):
            words = generate_text(rng, offset).split()
            matches = []
            for text, n_words, license_name, containment in notices:
                matches.append(
                    (len(words), len(words) + n_words, license_name, containment)
                )
                words += f"{text} {generate_text(rng, gap)}".split()
            texts.append(" ".join(words))
            expected.append(matches)
    rows = scan_licenses(create_documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: list(map(tuple, row.matches)) for row in rows} == dict(
        enumerate(expected)
    )


def test_notice_is_not_suppressed_by_similar_license_in_same_document(spark):
    lgpl_notice = (LGPL_NOTICE, 18, "LGPL-3.0", 1.0)
    gpl_notice = (REWORDED_NOTICE, 14, "GPL-3.0", 0.8)
    assert_notices_detected(
        spark, [lgpl_notice, gpl_notice, lgpl_notice], gaps=(0, 2, 5, 20, 1000)
    )


def test_reports_every_occurrence_of_repeated_notice(spark):
    notices = [(LGPL_NOTICE, 18, "LGPL-3.0", 1.0)] * 3 + [
        ("the MIT license", 3, "MIT", 1.0)
    ] * 3
    assert_notices_detected(spark, notices, gaps=(1, 10, 200))


@pytest.mark.parametrize("n_inserted", [5, 12])
def test_matches_full_span_of_notice_with_long_insertion(spark, n_inserted):
    text = LGPL_NOTICE.replace(" as ", f" {'name ' * n_inserted}as ")
    assert_notices_detected(
        spark, [(text, 18 + n_inserted, "LGPL-3.0", 14 / 16)] * 2, gaps=(200,)
    )


def test_no_false_negatives_or_false_positives(spark, nothing_fits_a_broadcast):
    rng = random.Random(14)
    templates = {
        str(i): generate_text(rng, rng.choice([3, 4, 8, 14, 15, 27, 60]))
        for i in range(25)
    }
    texts = [
        " ".join(
            apply_random_edits(rng, notice, rng.randint(0, 2))
            for notice in rng.sample(list(templates.values()), 3)
        )
        for _ in range(120)
    ]
    license_names = [*templates, "0", None, "x", "y"]
    templates_df = make_df(
        spark,
        license=license_names,
        text=[*templates.values(), "", texts[0], None, "ba"],
    )
    result_df = scan_licenses(
        create_documents(spark, enumerate(texts)),
        with_conflicting_columns(templates_df.union(templates_df)),
    )
    for doc_id, matches in collect_sorted_rows(result_df, "doc_id", "matches"):
        reported = {match.license: match.containment for match in matches}
        for name, template in templates.items():
            lower_bound, upper_bound = (
                max_containment(template, texts[doc_id], window_ratio)
                for window_ratio in (1.25, 5)
            )
            assert (
                max(lower_bound, 0.8) <= reported.pop(name) <= upper_bound
                if name in reported
                else lower_bound < 0.8
            )
        assert not reported


@pytest.mark.parametrize("similarity", [0.15, 0.5])
def test_band_count_is_minimal_for_target_miss_probability(spark, similarity):
    n_bands = (
        spark.range(1).select(required_band_count(lit(similarity), 1e-6)).first()[0]
    )
    band_miss_probability = 1 - similarity**ROWS_PER_BAND
    assert (
        band_miss_probability**n_bands <= 1e-6 < band_miss_probability ** (n_bands - 1)
    )


def test_empty_tables(spark):
    assert collect_sorted_rows(scan_licenses(create_documents(spark, []))) == []
    empty_templates_df = make_df(
        spark, license=["MIT"], text=["the MIT license"]
    ).limit(0)
    assert collect_sorted_rows(
        scan_licenses(
            create_documents(spark, [(1, "the MIT license")]), empty_templates_df
        ),
        "matches",
    ) == [([],)]
