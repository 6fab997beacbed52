"""Test atomic publishing: readers only see fully committed versions."""

from pathlib import Path

import pytest

from cashtide.sources import publishing
from cashtide.sources.filesystem import NewFolder
from cashtide.sources.metastore import register_tables
from cashtide.sources.publishing import TableFolder
from tests.support import Stopped, collect_sorted_rows, stop_before_completing


def publish(folder: TableFolder, **tables: range) -> None:
    with folder.publish() as draft:
        dfs = {
            name: folder.spark.range(ids.start, ids.stop, numPartitions=1)
            for name, ids in tables.items()
        }
        log_df = dfs.pop("log", None)
        draft.write_all(replace=dfs, append={"log": log_df} if log_df else {})


def test_read_fails_before_first_commit(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    with stop_before_completing():
        publish(folder, totals=range(1))
    assert folder.latest() is None
    with pytest.raises(FileNotFoundError):
        folder.read("totals")


def test_interrupted_publish_preserves_previous_version(spark, tmp_path):
    publish(TableFolder(spark, tmp_path), totals=range(1), log=range(1))
    with stop_before_completing():
        publish(TableFolder(spark, tmp_path), totals=range(5, 6), log=range(5, 6))
    folder = TableFolder(spark, tmp_path)
    assert collect_sorted_rows(folder.read("totals")) == [(0,)]
    publish(folder, log=range(1, 2))
    assert collect_sorted_rows(folder.read("log")) == [(0,), (1,)]
    assert collect_sorted_rows(folder.read("totals")) == [(0,)]
    assert [Path(path).name for path in folder.superseded()] == ["v000002"]


def test_exception_in_publish_block_aborts_commit(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    with pytest.raises(Stopped), folder.publish() as draft:
        draft.replace("totals", spark.range(1))
        raise Stopped
    assert folder.latest() is None


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    publish(TableFolder(spark, tmp_path), totals=range(1))
    folder = TableFolder(spark, tmp_path, keep=1)
    publish(folder, log=range(1))
    publish(folder, totals=range(2))
    publish(folder, totals=range(3))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "v000001",
        "v000002",
        "v000004",
    ]
    assert [Path(path).name for path in folder.superseded()] == ["v000001"]


def test_new_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another run"), TableFolder(
        spark, tmp_path
    ).publish() as draft:
        draft.append("log", spark.range(1))
        publish(TableFolder(spark, tmp_path), log=range(5, 6))
    assert collect_sorted_rows(TableFolder(spark, tmp_path).read("log")) == [(5,)]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    publish(folder, log=range(1))
    with pytest.raises(ValueError, match="cannot append"), folder.publish() as draft:
        draft.append("log", spark.range(1).selectExpr("string(id) AS id"))


@pytest.mark.parametrize(
    ("small_bytes", "n_folders"), [(0, 3), (publishing.SMALL_FOLDER_BYTES, 1)]
)
def test_appends_compact_only_small_folders_and_are_visible_in_metastore(
    spark, tmp_path, monkeypatch, small_bytes, n_folders
):
    monkeypatch.setattr(publishing, "SMALL_FOLDER_BYTES", small_bytes)
    folder = TableFolder(spark, tmp_path / "the bank's tables")
    database = f"published_{n_folders}"
    for step in range(1, 4):
        publish(folder, log=range(step, step + 1), totals=range(step, step + 1))
        register_tables(folder.current(), database)
        assert collect_sorted_rows(spark.table(f"{database}.totals")) == [(step,)]
        assert collect_sorted_rows(spark.table(f"{database}.log"), "id") == [
            (i,) for i in range(1, step + 1)
        ]
    assert len(folder.current().paths("log")) == n_folders


def test_external_data_is_read_in_place_and_not_modified(spark, tmp_path):
    external_path = tmp_path / "existing"
    spark.range(2).write.parquet(str(external_path))
    original_files = sorted(external_path.iterdir())
    folder = TableFolder(spark, tmp_path / "out")
    with folder.publish() as draft:
        draft.declare("log", spark.range(0).schema, adopt=str(external_path))
    publish(folder, log=range(2, 3))
    publish(folder, log=range(3, 4))
    register_tables(folder.current(), "adopted")
    assert (
        collect_sorted_rows(folder.read("log"))
        == collect_sorted_rows(spark.table("adopted.log"), "id")
        == [(0,), (1,), (2,), (3,)]
    )
    assert sorted(external_path.iterdir()) == original_files
