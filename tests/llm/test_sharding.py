"""Tests for jump consistent hashing against a scalar reference implementation, and for sharding invariants."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from cashtide.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    compute_shard_id,
    write_shards,
)
from tests.llm.corpus import create_documents
from tests.support import make_df, collect_sorted_rows


def compute_reference_shard(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 10**6))
def test_jump_hash_matches_scalar_reference(keys, n_shards):
    assert jump_hash(np.array(keys, np.int64), n_shards).tolist() == [
        compute_reference_shard(key, n_shards) for key in keys
    ]


def test_consecutive_keys_are_evenly_distributed():
    assert np.bincount(jump_hash(np.arange(240_000), 24)) == pytest.approx(
        [10_000] * 24, rel=0.05
    )


def test_adding_shard_moves_proportional_rows_only_to_new_shard(spark):
    move_counts = Counter(
        collect_sorted_rows(
            find_moved_rows(spark.range(50_000), 24, 25, key="id"), "new_shard"
        )
    )
    assert move_counts == {(24,): pytest.approx(2000, rel=0.1)}


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark):
    docs = create_documents(
        spark,
        [*[(i, "text") for i in range(300)], *[(None, None), (7, ""), (7, "")] * 40],
    )
    sharded_df = assign_shards(docs.withColumn("slot", lit("old")), 5)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs
    )
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for shard, slot, doc_id in collect_sorted_rows(
        sharded_df, "shard", "slot", "doc_id"
    ):
        slots_by_shard[shard].append(slot)
        shards_by_doc_id[doc_id].add(shard)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert len(shards_by_doc_id.pop(None)) == 1
    assert shards_by_doc_id == {i: {compute_reference_shard(i, 5)} for i in range(300)}


def test_duplicate_rows_are_numbered_across_multiple_partitions(
    spark, fixed_partitions
):
    docs = spark.range(30_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    rows = collect_sorted_rows(
        assign_shards(docs, 3).select("shard", "slot", spark_partition_id())
    )
    shard_sizes = Counter(shard for shard, _, _ in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert len(rows) == 30_000
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) < 10_000


def test_write_shards_creates_partition_directories_for_custom_key(spark, tmp_path):
    pages = make_df(spark, url=[None, *[f"page/{i}" for i in range(60)]])
    write_shards(pages, str(tmp_path / "out"), 3, key="url")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_sorted_rows(pages.select("url", compute_shard_id(pages, 3, "url")))
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert collect_sorted_rows(assign_shards(create_documents(spark, []), 4)) == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(create_documents(spark, []), 0)
