"""Stage-by-stage tests of the corpus pipeline on synthetic data. The credential used here is fake."""

import base64
import random
from string import ascii_lowercase
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cashtide.llm.queries import read_corpus_table
from cashtide.llm.shuffles import settled
from tests.llm.corpus import apply_random_edits, generate_text, with_conflicting_columns
from tests.support import Stopped, collect_sorted_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(corpus_dir, records: list[dict], question: str = "a question") -> str:
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    original = generate_text(rng, 200)
    question = generate_text(rng, 30)
    clean_text = generate_text(rng, 40)
    texts = [
        original,
        original,
        apply_random_edits(rng, original, 1),
        None,
        "",
        "12 + 34",
        f"{generate_text(rng, 50)} {question}",
    ]
    texts += [
        f"{clean_text} password=9f3b7c21d8e64a05",
        f"{generate_text(rng, 20_000)} {question}",
    ]
    records = [
        {"doc_id": doc_id, "text": text, "lang": "xx", "source": "a"}
        for doc_id, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(
        tmp_path, [*records, records[0], {"text": generate_text(rng, 30)}], question
    )

    docs = source_df = with_conflicting_columns(read_corpus_table(spark, corpus_dir))
    expected = [
        [0, 0, 1, 2, 6, 7, 8, None],
        [0, 6, 7, 8, None],
        [0, 7, 8, None],
        [0, 7, 8, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected):
        docs = settled(stage(spark, docs, corpus_dir))
        assert docs.dtypes == source_df.dtypes
        assert [row[0] for row in collect_sorted_rows(docs, "doc_id")] == expected_ids
    masked_text = f"{clean_text} password=[SECRET]"
    assert collect_sorted_rows(docs.subtract(source_df), "text", "n_chars") == [
        (masked_text, len(masked_text))
    ]

    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert [
        doc_id
        for doc_id, n_tokens, n_packed in collect_sorted_rows(token_counts_df)
        if n_tokens == n_packed
    ] == expected[-1]


def test_rejects_noise_and_unknown_languages_in_same_script(spark, tmp_path, data_dir):
    # The noise and the Finnish and Polish sentences are synthetic test data.
    rng = random.Random(17)
    invalid_texts = [
        *[
            " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(n_words))
            for n_words in (12, 300)
        ],
        base64.b64encode(rng.randbytes(900)).decode(),
        rng.randbytes(900).hex(" "),
        "Hyvää huomenta kaikille, tänään käymme yhdessä läpi viikon tärkeimmät uutiset ja puhumme myös säästä.",
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do kina, a później długo rozmawialiśmy przy herbacie.",
    ]
    sample_df = read_corpus_table(spark, str(data_dir / "sf0.001"))
    valid_records = [row.asDict() for row in sample_df.collect()] + [
        {"text": text} for text in ("a", "und", "by my way")
    ]
    invalid_records = [
        {"doc_id": -1, "text": text, "lang": lang}
        for text in invalid_texts
        for lang in ("en", None)
    ]
    corpus_dir = write_corpus(tmp_path, valid_records + invalid_records)
    filtered_df = corpus_pipeline.identify_languages(
        spark, read_corpus_table(spark, corpus_dir), corpus_dir
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        record["text"] for record in valid_records
    )


def test_keeps_language_with_uniformly_low_scores(spark, tmp_path):
    # A synthetic language whose alphabet is much larger than a language profile.
    rng = random.Random(18)
    alphabet = [chr(0x4E00 + i) for i in range(1500)]
    records = [
        {"text": "".join(rng.choices(alphabet, k=400)), "lang": "yy"} for _ in range(30)
    ]
    corpus_dir = write_corpus(
        tmp_path,
        records + [{"text": generate_text(rng, 100), "lang": "xx"} for _ in range(60)],
    )
    assert (
        corpus_pipeline.identify_languages(
            spark, read_corpus_table(spark, corpus_dir), corpus_dir
        ).count()
        == 90
    )


def test_unlabeled_corpus_keeps_all_languages(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        [{"doc_id": 1, "text": "字"}, {"doc_id": 2, "text": "1"}, {"doc_id": 3}],
    )
    assert collect_sorted_rows(
        corpus_pipeline.identify_languages(
            spark, read_corpus_table(spark, corpus_dir), corpus_dir
        ),
        "doc_id",
    ) == [(1,)]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(tmp_path, [])),
            "doc_id",
            "sequence_id",
        )
        == []
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(tmp_path, [])
    output_dir = str(tmp_path / "out")
    first_stage = mock.Mock(return_value=spark.range(3))
    second_stage = mock.Mock(side_effect=[Stopped, spark.range(2)])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    assert corpus_pipeline.run(spark, corpus_dir, output_dir).count() == 2
    assert first_stage.call_count == 1
    assert second_stage.call_args.args[1].count() == 3


def test_resume_rejects_different_input_tables(
    spark, tmp_path, tmp_path_factory, monkeypatch
):
    corpus_dir = write_corpus(tmp_path, [])
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("only", mock.Mock(return_value=spark.range(3)))]
    )
    corpus_pipeline.run(spark, corpus_dir, output_dir)
    assert corpus_pipeline.run(spark, f"{corpus_dir}/", output_dir).count() == 3
    with pytest.raises(ValueError, match="not built from"):
        corpus_pipeline.run(
            spark, write_corpus(tmp_path_factory.mktemp("other"), []), output_dir
        )
