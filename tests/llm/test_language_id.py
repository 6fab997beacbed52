"""Test rank-order n-gram profiles against a pure Python reference, and their accuracy on held-out documents."""

import random
from collections import Counter
from itertools import groupby

import pytest

from cashtide.llm import language_id
from cashtide.llm.language_id import (
    filter_known_languages,
    train_profiles,
    with_language,
)
from cashtide.llm.queries import predict_languages, read_corpus_table
from tests.llm.corpus import create_documents, generate_text, with_conflicting_columns
from tests.support import make_df, get_query_plan, collect_sorted_rows

LABELLED_SAMPLES = [
    ("en", "The weather was fine, and they went out with their children to the water."),
    ("en", "It is nothing that the others would have thought of."),
    ("de", "Das Wetter war schön, und sie gingen mit ihren Kindern über die Straße."),
    ("ru", "Погода была хорошая, и они пошли с детьми к воде."),
    (None, "zzz zzz"),
    ("xx", None),
    ("yy", "123"),
]


def top_ngrams(text: str, size: int) -> list[str]:
    words = [
        f" {''.join(chars)} "
        for is_word, chars in groupby(text.lower(), str.isalpha)
        if is_word
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


@pytest.fixture(scope="module")
def labelled(spark):
    return with_conflicting_columns(
        make_df(
            spark,
            lang=[row[0] for row in LABELLED_SAMPLES],
            text=[row[1] for row in LABELLED_SAMPLES],
        )
    )


def test_distances_match_reference_implementation(spark, labelled):
    profiles = {
        name: top_ngrams(
            " ".join(text for lang, text in LABELLED_SAMPLES if lang == name), 80
        )
        for name in ("de", "en", "ru")
    }
    texts = [
        "the other weather",
        "DIE schöne Straße!",
        "вода и дети",
        "q",
        "字",
        generate_text(random.Random(7), 50_000),
    ]
    docs = create_documents(spark, enumerate(texts))
    result_df = with_language(
        docs, train_profiles(labelled, size=80), text_profile_size=30
    )
    assert result_df.columns == [*docs.columns, "lang_pred"]
    for text, language, score in collect_sorted_rows(
        result_df, "text", "lang_pred", "score"
    ):
        ngrams = top_ngrams(text, 30)
        distance, nearest_language = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 80
                    for rank, ngram in enumerate(ngrams)
                ),
                name,
            )
            for name, profile in profiles.items()
        )
        assert (language, score) == (
            nearest_language,
            pytest.approx(1 - distance / (80 * len(ngrams))),
        )


def test_drops_texts_without_letters_or_in_unknown_languages(spark, labelled):
    valid_rows = [(None, "the water"), (1, "über"), (1, "über")]
    docs = create_documents(
        spark, [*valid_rows, (2, None), (3, ""), (4, "1 + ½"), (5, "天气很好")]
    )
    profiles = train_profiles(labelled)
    undetermined_df = with_language(docs, profiles).filter("lang_pred = 'und'")
    assert collect_sorted_rows(undetermined_df, "doc_id", "score") == [
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    filtered_df = filter_known_languages(docs, profiles)
    assert get_query_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        create_documents(spark, valid_rows)
    )


def test_handles_empty_inputs(spark, labelled):
    empty_profiles = train_profiles(labelled.limit(0))
    assert collect_sorted_rows(
        with_language(create_documents(spark, [(1, "text")]), empty_profiles),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert (
        collect_sorted_rows(with_language(create_documents(spark, []), empty_profiles))
        == []
    )


def test_training_rejects_too_many_languages(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_profiles(labelled)


def test_accuracy_on_held_out_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    held_out_df = (
        predict_languages(spark, sf_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, sf_dir), "doc_id")
    )
    is_correct = [
        predicted == actual
        for predicted, actual in collect_sorted_rows(held_out_df, "lang_pred", "lang")
    ]
    assert len(is_correct) > 250
    assert sum(is_correct) / len(is_correct) > 0.98
