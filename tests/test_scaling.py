"""Test large-scale join, ordering and iterative code paths by forcing them on small inputs."""

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from cashtide.scaling import joins
from cashtide.scaling.components import find_connected_components
from cashtide.scaling.ordering import with_previous_row, with_running_totals
from cashtide.scaling.parallel import run_concurrently
from cashtide.scaling.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    staged,
)
from cashtide.scaling.sizes import estimate_bytes, repartition_if_small
from tests.support import make_df, sort_rows, get_query_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(
    spark, nothing_fits_a_broadcast, how, match_nulls
):
    facts = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 50 END AS key"
    )
    lookup = make_df(spark, key=[None, 7, 7, 2, 5, 1000], label=list("abcdef"))
    salted = joins.join_lookup(facts, lookup, ["key"], how, match_nulls=match_nulls)
    assert "_salt" in get_query_plan(salted)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        joins.join_on(facts, lookup, ["key"], how, match_nulls=match_nulls)
    )


def test_skewed_join_key_is_distributed_across_partitions(
    spark, nothing_fits_a_broadcast, fixed_partitions
):
    facts = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined = joins.join_lookup(facts, spark.range(30_000).toDF("key"), ["key"])
    assert largest_task_share(joined) < 0.25


def test_broadcasts_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_ESTIMATE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)

    def is_broadcast(n_rows: int, value_expr: str) -> bool:
        df = spark.range(n_rows, numPartitions=1).selectExpr(f"{value_expr} AS value")
        return "broadcast" in get_query_plan(joins.broadcast_if_small(df), "extended")

    assert is_broadcast(1000, "id")
    # Each of these compresses to a tiny file.
    assert not is_broadcast(10_000, "1")
    assert not is_broadcast(1000, "named_struct('text', repeat('x', 200))")
    assert not is_broadcast(1000, "array_repeat(0D, 50)")


def test_small_file_with_large_in_memory_size_is_not_broadcast(spark):
    lookup = staged(
        spark.range(300_000).selectExpr("repeat('path/', 200) AS file_id", "id")
    )
    assert estimate_bytes(lookup) < 10 * 2**20
    assert "Broadcast" not in get_query_plan(
        spark.range(10**9).join(joins.broadcast_if_small(lookup), "id")
    )
    assert "SortMergeJoin" in get_query_plan(
        joins.join_lookup(spark.range(1000), lookup, ["id"], "left")
    )
    assert "Broadcast" in get_query_plan(
        spark.range(10**9).join(
            joins.broadcast_if_small(lookup.filter("id < 99")), "id"
        )
    )


@pytest.mark.parametrize(
    ("n_rows", "is_shuffled"), [(10, False), (100_000, True), (10**12, False)]
)
def test_repartition_if_small_skips_tiny_and_large_inputs(spark, n_rows, is_shuffled):
    assert (
        "Exchange" in get_query_plan(repartition_if_small(spark.range(n_rows), "id"))
    ) == is_shuffled


@pytest.mark.parametrize("size", [1, 17, 3000])
def test_running_totals_match_sequential_sum(spark, size):
    random_choice = random.Random(size).choice
    records = [
        (random_choice(["a", "a", "b", None]), position, random_choice(range(-9, 9)))
        for position in range(size)
    ] + [("a", -1, 0)]
    series_keys, positions, values = map(list, zip(*records))
    df = make_df(spark, series=series_keys, place=positions, value=values)
    actual = with_running_totals(df, ["place"], {"sum": col("value")}, ["series"])
    expected = []
    for key in set(series_keys):
        sorted_rows = sort_rows(record for record in records if record[0] == key)
        expected += [
            (*record, total)
            for record, total in zip(
                sorted_rows, accumulate(record[2] for record in sorted_rows)
            )
        ]
    assert collect_sorted_rows(actual) == sort_rows(expected)


def test_global_running_total_is_distributed_across_partitions(spark, fixed_partitions):
    totals = with_running_totals(spark.range(50_000), ["id"], {"rank": lit(1)})
    assert largest_task_share(totals.filter("rank = id + 1")) < 0.3


def test_with_previous_row_crosses_partition_boundaries(spark):
    names = random.Random(1).choices(["a", "b", None], k=2000)
    sorted_rows = sorted(
        zip(names, range(2000)), key=lambda row: (row[0] or "", row[1])
    )
    actual = with_previous_row(
        make_df(spark, name=names, place=list(range(2000)))
    ).collect()
    previous_by_row = {
        (row.name, row.place): row.previous and tuple(row.previous) for row in actual
    }
    assert previous_by_row == dict(zip(sorted_rows, [None, *sorted_rows]))


def test_connected_components_of_chain_cycle_and_star_graphs(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 102), (102, 100), (300, 300)]
    edges += [(250, leaf) for leaf in range(200, 210)]
    actual = find_connected_components(
        make_df(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    expected = (
        dict.fromkeys(range(1, 60), 0)
        | {101: 100, 102: 100}
        | dict.fromkeys([*range(201, 210), 250], 200)
    )
    assert collect_sorted_rows(actual) == sort_rows(expected.items())


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_stub_session("yarn", None))


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner = create_scratch_folder(spark, "inner")
    assert Path(outer.removeprefix("file:")).is_dir()
    assert not Path(inner.removeprefix("file:")).exists()


def test_concurrent_actions_inherit_scratch_scope(spark):
    with scratch_scope():
        folders = run_concurrently(
            spark,
            lambda: create_scratch_folder(spark, "one"),
            lambda: create_scratch_folder(spark, "two"),
        )
        paths = [Path(folder.removeprefix("file:")) for folder in folders]
        assert all(path.is_dir() for path in paths)
    assert not any(path.exists() for path in paths)


def largest_task_share(df) -> float:
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    return max(sizes) / sum(sizes)
