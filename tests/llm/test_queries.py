"""Tests for queries on the sample tables: output columns, parity with reference SQL, and native query plans."""

import hashlib
import re
import zlib

import pytest

from cashtide.llm import queries, shuffles
from tests.support import assert_matches_sql, get_query_plan, collect_sorted_rows


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["benchmark_overlap", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


@pytest.mark.parametrize("query", [queries.license_notices, queries.secret_findings])
def test_scans_use_no_python_udfs_in_any_stage(spark, folder, monkeypatch, query):
    staged_dfs, original_staged = [], shuffles.staged
    monkeypatch.setattr(
        shuffles, "staged", lambda df: staged_dfs.append(df) or original_staged(df)
    )
    result_df = query(spark, folder)
    assert not any(
        re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(df))
        for df in [*staged_dfs, result_df]
    )
    spans = collect_sorted_rows(result_df, "spans")
    assert len(spans) == queries.read_corpus_table(spark, folder).count()
    assert re.fullmatch(r"[\w.-]+:\d+:\d+(,.*)?", spans[-1][0])


def test_checksums_match_document_text(spark, folder):
    texts = {
        doc_id: text.encode()
        for doc_id, text in collect_sorted_rows(
            queries.read_corpus_table(spark, folder), "doc_id", "text"
        )
    }
    for row in queries.build_shard_manifest(spark, folder).collect():
        assert (row.size, row.text_crc32) == (
            len(texts[row.doc_id]) + 8,
            zlib.crc32(texts[row.doc_id]),
        )
        assert row.grown_shard in (row.shard, 24)
    for row in queries.find_repeated_passages(spark, folder).collect():
        is_unchanged = row.kept_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()
        assert is_unchanged == (row.n_removed == 0) == (row.n_spans == 0)
