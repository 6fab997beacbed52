"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cashtide.cli import main
from cashtide.plans.registry import sql_statements
from cashtide.sources.publishing import TableFolder
from cashtide.sources.tables import read_table, stream_table
from cashtide.streaming import feed, raw_rows
from cashtide.streaming.csv_ingest import ingest_line_table
from cashtide.streaming.registry import LIVE_JOBS
from cashtide.streaming.runner import STATE_SETTINGS
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    MOVEMENT_CSV_HEADER,
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    make_line_rows,
    make_movement,
    make_posting,
    make_raw_row,
    collect_sorted_rows,
    table,
    write_tables,
)

# Output table name for each streaming job.
RESULTS = {
    "daily_position": "daily_position",
    "intraday_flow": "intraday_flow",
    "weekly_product_flow": "weekly_product_flow",
    "top_counterparties": "ranking",
    "liquidity_alerts": "alerts",
    "quality_monitor": "daily_quality",
    "clean_ledger": "ledger",
}


class FileStreamSource:
    """A streaming source directory that tests append to, one Parquet file at a time."""

    def __init__(self, spark, folder: Path, name: str):
        self.name = name
        self.path = folder / f"{name}.parquet"
        self.path.mkdir(parents=True)
        self.stream = stream_table(spark, str(folder), name)

    def deliver(self, records: list[dict]) -> None:
        target_path = self.path / f"{len(list(self.path.iterdir()))}.parquet"
        temp_path = self.path / ".unfinished"
        pq.write_table(make_arrow_table(self.name, records), temp_path)
        temp_path.rename(target_path)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a failure after a micro-batch is published but before it is committed to the checkpoint."""
    last_commit = max((output_dir / "_checkpoint/commits").glob("[0-9]*"))
    last_commit.unlink()
    for checksum in last_commit.parent.glob(f"*{last_commit.name}.crc*"):
        checksum.unlink()


def run_with_stops(spark, name: str, folder: Path) -> None:
    build_job, source_table, static_tables = LIVE_JOBS[name]
    tables = build_edge_case_tables()
    batch_input_dir = write_tables(folder, tables)
    records = random.Random(name).sample(
        tables[source_table], len(tables[source_table])
    )
    source = FileStreamSource(spark, folder / "arrivals", source_table)
    output_dir = folder / "output"
    job = build_job(
        source.stream,
        *[
            read_table(spark, batch_input_dir, table_name)
            for table_name in static_tables
        ],
    )

    def update_then_fail(batch, draft) -> None:
        job.update(batch, draft)
        raise Stopped

    source.deliver(records[0::3])
    job.catch_up(output_dir)
    source.deliver(records[1::3])
    with pytest.raises(StreamingQueryException, match="Stopped"):
        replace(job, update=update_then_fail).catch_up(output_dir)
    job.catch_up(output_dir)
    delete_last_commit(output_dir)
    source.deliver(records[2::3])
    snapshot = job.catch_up(output_dir)

    assert snapshot.notes["batch_id"] == 2
    assert_matches_sql(
        snapshot.read(RESULTS[name]),
        sql_statements()[f"stream_{name}"],
        batch_input_dir,
    )


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(LIVE_JOBS)) as pool:
        return {
            name: pool.submit(
                run_with_stops, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in LIVE_JOBS
        }


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    interrupted_runs, name
):
    interrupted_runs[name].result()


def test_liquidity_alert_is_raised_then_cleared(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "movement_feed")
    job = feed.live_liquidity_alerts(
        source.stream, table(spark, "movements", [make_movement(1, amount="10")])
    )
    source.deliver([make_posting(2, direction="egreso", amount="15")])
    assert collect_sorted_rows(
        job.catch_up(tmp_path / "out").read("alerts"), "net_flow", "status"
    ) == [(-5, "raised")]
    source.deliver(
        [make_posting(2, direction="egreso", amount="15"), make_posting(3, amount="5")]
    )
    assert collect_sorted_rows(job.catch_up(tmp_path / "out").read("alerts")) == []
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


def test_deduplication_uses_earliest_record_even_if_it_arrives_late(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "raw_movements")
    job = raw_rows.live_clean_ledger(source.stream, table(spark, "raw_products", []))
    batches = [
        (
            [make_raw_row(30, "1", amount="3"), make_raw_row(31, None, amount="7")],
            [(1, 3), (None, 7)],
        ),
        (
            [make_raw_row(20, "1.0", amount="abc"), make_raw_row(40, "x", amount="8")],
            [(None, 7)],
        ),
        (
            [make_raw_row(10, "01", amount="5"), make_raw_row(11, "y", amount="9")],
            [(1, 5), (None, 9)],
        ),
    ]
    for records, expected in batches:
        source.deliver(records)
        job.start(tmp_path / "out", register_as="live").awaitTermination()
        assert (
            collect_sorted_rows(
                spark.sql("SELECT movement_id, amount FROM live.ledger")
            )
            == expected
        )
    assert collect_sorted_rows(spark.table("live.entries"), "amount") == [
        (3,),
        (5,),
        (7,),
        (9,),
    ]


def test_single_posting_rewrites_only_one_counterparty_bucket(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "movement_feed")
    job = feed.live_top_counterparties(source.stream, n=2)
    source.deliver(
        [
            make_posting(i, counterparty=f"bank {i}", amount=str(i))
            for i in range(1, 201)
        ]
    )
    job.catch_up(tmp_path / "out")
    source.deliver([make_posting(900, counterparty="bank 200", amount="-150")])
    snapshot = job.catch_up(tmp_path / "out")
    assert collect_sorted_rows(
        snapshot.read("ranking"), "volume_rank", "counterparty"
    ) == [(1, "bank 199"), (2, "bank 198")]
    assert Counter(snapshot.tables["volumes"].parts.values()) == {
        "v000001": 15,
        "v000002": 1,
    }
    assert snapshot.read("volumes").count() == 200


def test_line_backlog_is_ingested_in_whole_file_micro_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "movement_lines")
    lines = make_line_rows({1: ["monto", "10", "11"], 2: ["monto", "20", "21", "22"]})
    for line_indices in ([1, 3], [0, 4, 5], [2, 6]):
        source.deliver([lines[i] for i in line_indices])
    snapshot = ingest_line_table(spark, str(tmp_path), batch_bytes=1).catch_up(
        tmp_path / "out"
    )
    assert snapshot.notes["batch_id"] == 2
    assert collect_sorted_rows(snapshot.read("files"), "file_id", "n_records") == [
        (1, 2),
        (2, 3),
    ]
    assert collect_sorted_rows(snapshot.read("raw_records"), "amount") == [
        ("10",),
        ("11",),
        ("20",),
        ("21",),
        ("22",),
    ]


def test_single_run_processes_backlog_in_multiple_micro_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "movement_feed")
    for ids in ([1, 2], [2, 3], [1, 4]):
        source.deliver([make_posting(i) for i in ids])
    job = feed.live_daily_position(
        stream_table(spark, str(tmp_path), "movement_feed", batch_bytes=1)
    )
    snapshot = job.catch_up(tmp_path / "out")
    assert snapshot.notes["batch_id"] == 2
    assert collect_sorted_rows(
        snapshot.read("daily_position"), "n_movements", "balance"
    ) == [(4, 4)]


def test_small_output_table_is_written_as_single_file(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "movement_feed")
    source.deliver(build_edge_case_tables()["movement_feed"])
    snapshot = feed.live_intraday_flow(source.stream).catch_up(tmp_path / "out")
    assert len(snapshot.read("intraday_flow").inputFiles()) == 1


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "movement_feed")
    command = [
        "live",
        "daily_position",
        "--tables",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    source.deliver([make_posting(1)])
    assert main(command) == 0
    source.deliver([make_posting(2)])
    os.utime(source.path / "1.parquet", (10**9, 10**9))
    assert main(command) == 0
    assert collect_sorted_rows(
        TableFolder(spark, tmp_path / "out").read("daily_position"), "n_movements"
    ) == [(2,)]


def test_running_stream_publishes_after_each_micro_batch(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "movement_feed")
    folder = TableFolder(spark, tmp_path / "out")
    query = feed.live_daily_position(source.stream).start(
        folder.path, every="100 milliseconds"
    )
    try:
        for i in range(1, 4):
            source.deliver([make_posting(1), make_posting(i)])
            query.processAllAvailable()
            assert collect_sorted_rows(
                folder.read("daily_position"), "n_movements"
            ) == [(i,)]
    finally:
        query.stop()
    assert [Path(path).name for path in folder.superseded()] == ["v000002"]


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    command = ["ingest", "--landing", str(landing_dir), "--output", str(output_dir)]
    # The second record is deliberately malformed: it has an unclosed quote.
    content = (
        f'{MOVEMENT_CSV_HEADER}\n1,2024-01-01,1,ingreso,NA,PEN,A,\n\n2,"unclosed\n'
    )
    (landing_dir / "a.csv").write_text(content)
    assert main(command) == 0
    delete_last_commit(output_dir)
    (landing_dir / "b.csv").write_text(content)
    (landing_dir / "c.csv").write_text(f"{MOVEMENT_CSV_HEADER}\n")
    assert main(command) == 0

    snapshot = TableFolder(spark, output_dir).current()
    assert [
        (Path(file).name, *counts)
        for file, *counts in collect_sorted_rows(snapshot.read("files"))
    ] == [
        ("a.csv", 1, 1, 1, 0, 1),
        ("b.csv", 1, 1, 1, 0, 1),
        ("c.csv", 0, 0, 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(snapshot.read("raw_records"), "line_no", "movement_id")
        == [(2, "1")] * 2
    )
    assert (
        collect_sorted_rows(snapshot.read("set_aside_lines"), "line_no", "line_text")
        == [(4, '2,"unclosed')] * 2
    )
