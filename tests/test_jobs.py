"""End-to-end tests for the batch jobs: reruns, failure recovery and rejected input. All rows are synthetic."""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cashtide.cli import main
from cashtide.jobs.cleaning import publish_clean_ledger, upsert_catalog
from cashtide.jobs.corrections import MonthlyLedger
from cashtide.jobs.dashboard import refresh_dashboard
from cashtide.jobs.database import ConstraintError, LedgerDatabase
from cashtide.jobs.export import read_export
from cashtide.jobs.position import DailyPosition
from cashtide.jobs.report import SHEETS, ReportArchive
from cashtide.operators import deliveries
from cashtide.operators.cleaning import UnreadableDateError
from cashtide.operators.filters import slice_movements
from cashtide.plans.registry import named_queries, sql_statements
from cashtide.sources.metastore import register_tables
from cashtide.sources.publishing import SUPERSEDED, TableFolder
from cashtide.sources.tables import read_tables, table_path
from tests.awkward_tables import FILES, build_edge_case_tables
from tests.support import (
    MOVEMENT_CSV_HEADER,
    make_arrow_table,
    assert_matches_sql,
    make_products_df,
    day,
    make_df,
    make_line_rows,
    make_movement,
    make_posting,
    make_raw_row,
    collect_sorted_rows,
    stop_before_completing,
    table,
    write_tables,
)

VISUALS = (
    "currency_totals",
    "monthly_net_by_currency",
    "liquidity_series",
    "product_distribution",
    "critical_days",
)


@pytest.fixture
def csv_inputs(tmp_path) -> list[str]:
    ledger_dir = tmp_path / "ledger"
    ledger_dir.mkdir()
    (ledger_dir / "1.csv").write_text(
        f"{MOVEMENT_CSV_HEADER}\n1,2024-01-01,1,ingreso,1500,PEN,A,\n2,2024-01-02,1,egreso,40,PEN,B,\n"
    )
    (ledger_dir / "2.csv").write_text(
        f"{MOVEMENT_CSV_HEADER}\n2,2024-01-02,1,egreso,99,PEN,B,\n3,2024-02-30,1,egreso,1,USD,B,\n"
    )
    (tmp_path / "products.csv").write_text(
        'producto_id,nombre_producto\n1,"Repo, serie ""B"""\n'
    )
    return ["--ledger", str(ledger_dir), "--products", str(tmp_path / "products.csv")]


def test_report_from_csv_files(spark, tmp_path, csv_inputs, capsys):
    assert (
        main(
            [
                "report",
                *csv_inputs,
                "--output",
                str(tmp_path / "out"),
                "--run-date",
                "2024-03-01",
                "--csv",
            ]
        )
        == 0
    )
    report = ReportArchive(spark, tmp_path / "out").reports()[day("2024-03-01")]
    stdout = capsys.readouterr().out
    for text in (
        "4 rows loaded, 2 removed",
        "2024-01-01 to 2024-01-02",
        "S/           1,460.00",
        report.path,
    ):
        assert text in stdout
    assert collect_sorted_rows(report.read("by_product")) == [
        ('Repo, serie "B"', "PEN", 2, 1500, 40, 770)
    ]
    assert {path.name for path in Path(report.path, "csv").iterdir()} == set(SHEETS)


def test_strict_report_writes_nothing_on_invalid_date(
    spark, tmp_path, csv_inputs, capsys
):
    assert (
        main(["report", *csv_inputs, "--output", str(tmp_path / "out"), "--strict"])
        == 1
    )
    assert "2024-02-30" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_missing_input_prints_single_line_error(spark, tmp_path, csv_inputs, capsys):
    assert (
        main(
            [
                "report",
                *csv_inputs,
                "--ledger",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert (
        capsys.readouterr().err
        == f"cashtide: no such file or folder: {tmp_path / 'nowhere'}\n"
    )


def test_rerun_overwrites_only_its_run_date(spark, tmp_path):
    def make_raw_df(*amounts: str):
        records = [
            make_raw_row(order, str(order), amount=amount)
            for order, amount in enumerate(amounts)
        ]
        return table(spark, "raw_movements", records)

    friday = day("2024-03-01")
    monday = day("2024-03-04")
    archive = ReportArchive(spark, tmp_path)
    archive.publish(friday, make_raw_df("1"), make_products_df(spark))
    first_monday_report = archive.publish(
        monday, make_raw_df("1", "2", "3"), make_products_df(spark)
    )
    with stop_before_completing():
        archive.publish(day("2024-03-05"), make_raw_df("7"), make_products_df(spark))
    archive.publish(monday, make_raw_df("4", "5"), make_products_df(spark))
    detail_totals_df = archive.control_totals().filter("sheet = 'detail'")
    assert collect_sorted_rows(detail_totals_df) == [
        (friday, "detail", 1, 1),
        (monday, "detail", 2, 9),
    ]
    assert not Path(first_monday_report.path).exists()


def test_cli_rerun_repoints_registered_tables_and_marks_old_version_superseded(
    spark, tmp_path, csv_inputs, capsys
):
    def run_report(run_date: str) -> str:
        options = [
            "--output",
            str(tmp_path / "out"),
            "--run-date",
            run_date,
            "--register-as",
            "daily",
            "--changes",
        ]
        assert main(["report", *csv_inputs, *options]) == 0
        return capsys.readouterr().out

    assert "Superseded" not in run_report("2024-03-01") + run_report("2024-03-04")
    (tmp_path / "ledger/1.csv").write_text(
        f"{MOVEMENT_CSV_HEADER}\n5,2024-01-01,1,ingreso,1500,PEN,A,\n"
    )
    with stop_before_completing():
        run_report("2024-03-04")
    assert collect_sorted_rows(spark.table("daily_20240304.detail"), "movement_id") == [
        (1,),
        (2,),
    ]

    first_version_dir = tmp_path / "out/2024-03-04/v000001"
    assert f"Superseded: {first_version_dir}" in run_report("2024-03-04")
    assert [
        marker.parent for marker in (tmp_path / "out").glob(f"*/*/{SUPERSEDED}")
    ] == [first_version_dir]
    assert collect_sorted_rows(
        spark.table("daily_20240304.detail"), "movement_id", "amount"
    ) == [(2, 99), (5, 1500)]
    assert collect_sorted_rows(
        spark.table("daily_20240301.detail"), "movement_id", "amount"
    ) == [(1, 1500), (2, 40)]
    assert collect_sorted_rows(spark.table("daily_20240301.changes")) == []
    assert collect_sorted_rows(
        spark.table("daily_20240304.changes").filter(
            "sheet IN ('detail', 'daily_flow')"
        )
    ) == [
        ("daily_flow", "2024-01-02", "PEN", "changed", -40, -99),
        ("detail", "1", None, "removed", 1500, None),
        ("detail", "2", None, "changed", 40, 99),
        ("detail", "5", None, "added", None, 1500),
    ]


def test_report_spark_job_count_is_bounded(spark, data_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "report")
    named_queries()["report_run"](spark, str(data_dir / "sf0.001")).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("report")) <= 28


def test_clean_ledger_job_records_row_counts_and_supports_strict_mode(spark, tmp_path):
    raw_movements_df = table(
        spark,
        "raw_movements",
        [
            make_raw_row(1, "1"),
            make_raw_row(2, "1"),
            make_raw_row(3, "2", value_date="soon"),
        ],
    )
    raw_products_df = table(spark, "raw_products", [])
    with pytest.raises(UnreadableDateError):
        publish_clean_ledger(
            raw_movements_df, raw_products_df, tmp_path / "out", strict=True
        )
    assert not (tmp_path / "out").exists()
    publish_clean_ledger(raw_movements_df, raw_products_df, tmp_path / "out")
    assert TableFolder(spark, tmp_path / "out").current().notes == {
        "rows_loaded": 3,
        "rows_removed": 2,
    }


def test_catalog_upsert_is_idempotent(spark, tmp_path):
    changes = {2: "Repo II", 3: "Swap", 4: "x" * 51}
    merged_df = upsert_catalog(make_products_df(spark), changes, tmp_path).read(
        "products"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "Overnight", "kept"),
        (2, "Repo II", "renamed"),
        (3, "Swap", "inserted"),
    ]
    rerun_df = upsert_catalog(merged_df, changes, tmp_path).read("products")
    assert collect_sorted_rows(rerun_df) == [
        (1, "Overnight", "kept"),
        (2, "Repo II", "kept"),
        (3, "Swap", "kept"),
    ]


def test_database_load_query_merge_and_export(spark, tmp_path, csv_inputs):
    database_args = ["--database", str(tmp_path / "db")]
    assert main(["load", *csv_inputs, *database_args, "--register-as", "treasury"]) == 0
    assert collect_sorted_rows(
        spark.sql("SELECT movement_id, amount FROM treasury.movements")
    ) == [(1, 1500), (2, 40)]
    assert collect_sorted_rows(
        spark.sql("SELECT net_flow FROM treasury.negative_flow_days")
    ) == [(-40,)]
    load_statuses = collect_sorted_rows(
        spark.table("treasury.load_log"), "status", "reason"
    )
    assert load_statuses == [("invalid", "line 3, value_date: date"), ("loaded", None)]

    pq.write_table(
        make_arrow_table("movement_feed", [make_posting(7)]), tmp_path / "feed.parquet"
    )
    assert (
        main(["merge", *database_args, "--feed", str(tmp_path / "feed.parquet")]) == 0
    )
    assert main(["export", *database_args, "--output", str(tmp_path / "export")]) == 0
    assert collect_sorted_rows(
        read_export(spark, tmp_path / "export"), "movement_id"
    ) == [(1,), (2,), (7,)]


@pytest.fixture
def database(spark, tmp_path) -> LedgerDatabase:
    products = [row.asDict() for row in make_products_df(spark).collect()]
    tables_dir = write_tables(
        tmp_path,
        {"movements": [make_movement(3), make_movement(4)], "products": products},
    )
    db = LedgerDatabase(spark, tmp_path / "database")
    db.create_tables(
        table_path(tables_dir, "movements"), table_path(tables_dir, "products")
    )
    return db


def test_interrupted_or_repeated_load_inserts_rows_exactly_once(spark, database):
    lines = table(spark, "movement_lines", make_line_rows(FILES))
    with stop_before_completing():
        database.load_movements(lines)
    assert database.folder.read("movements").count() == 2

    database.create_tables()
    assert dict(
        collect_sorted_rows(
            database.load_movements(lines).filter("status != 'loaded'"),
            "file_id",
            "reason",
        )
    ) == {
        20: "an id is in an earlier file",
        50: "id 1004 repeats",
        60: "id 3 is already stored",
        70: "line 3, record: field_count",
        80: "line 2, record: quoting",
        90: "line 2, record: field_count",
        110: "line 2, product_id: foreign_key",
        120: "line 2, counterparty: length",
        140: "line 2, value_date: date",
        150: "line 2, amount: amount",
        160: "line 2, movement_id: not_null",
        170: "line 2, record: field_count",
    }
    assert collect_sorted_rows(
        database.load_movements(lines).filter("status = 'loaded'"),
        "file_id",
        "n_records",
    ) == [(40, 0)]
    assert [
        row[0] for row in collect_sorted_rows(database.folder.read("movements"))
    ] == [3, 4, 1001, 1002, 1003, 1005, 1010]


def test_date_filter_on_loaded_ledger_uses_data_skipping(
    spark, tmp_path, fixed_partitions
):
    records = [
        f"{index},2024-{index % 12 + 1:02d}-15,,ingreso,1,PEN,A,"
        for index in range(1200)
    ]
    database = LedgerDatabase(spark, tmp_path / "db")
    database.create_tables()
    database.load_movements(
        table(
            spark,
            "movement_lines",
            make_line_rows({1: [MOVEMENT_CSV_HEADER, *records]}),
        )
    )
    march_df = slice_movements(
        database.folder.read("movements"),
        start=day("2024-03-01"),
        end=day("2024-03-31"),
    )
    assert len(march_df.collect()) == 100
    scan = march_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 400

    filters = [
        "--currency",
        "PEN",
        "USD",
        "--start",
        "2024-11-15",
        "--end",
        "2024-12-15",
    ]
    assert (
        main(
            [
                "slice",
                "--database",
                str(tmp_path / "db"),
                *filters,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert len(pq.read_table(tmp_path / "out")) == 200


def test_corrections_are_idempotent_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    ledger = MonthlyLedger(spark, tmp_path)
    ledger.store(
        table(
            spark,
            "movements",
            [make_movement(month, f"2024-0{month}-01", "10") for month in (1, 2, 3)],
        )
    )
    register_tables(ledger.folder.current(), "monthly")
    redated_posting = make_posting(1, value_date="2024-02-09", amount="11")
    invalid_posting = make_posting(3, currency="EUR")
    feed = table(
        spark,
        "movement_feed",
        [redated_posting, redated_posting, invalid_posting, make_posting(9)],
    )
    with stop_before_completing():
        ledger.apply_corrections(feed, make_products_df(spark))
    for _ in range(2):
        snapshot = MonthlyLedger(spark, tmp_path).apply_corrections(
            feed, make_products_df(spark)
        )
        assert collect_sorted_rows(
            ledger.with_status(),
            "movement_id",
            "month",
            "amount",
            "status",
            "previous_amount",
        ) == [
            (1, "2024-02", 11, "corrected", 10),
            (2, "2024-02", 10, "unchanged", None),
            (3, "2024-03", 10, "refused", None),
        ]
        assert snapshot.tables["ledger"].parts == {
            "2024-02": "v000003",
            "2024-03": "v000001",
        }
    assert collect_sorted_rows(snapshot.read("history"), "movement_id", "month") == [
        (1, "2024-01")
    ]
    assert collect_sorted_rows(snapshot.read("quarantine"), "movement_id", "fault") == [
        (3, "currency: domain")
    ]
    assert [
        Path(path).parent.name
        for path in ledger.read(start=day("2024-03-01")).inputFiles()
    ] == ["part=2024-03"]
    register_tables(snapshot, "monthly")
    assert collect_sorted_rows(
        spark.table("monthly.ledger"), "movement_id", "amount"
    ) == [(1, 11), (2, 10), (3, 10)]


@pytest.mark.parametrize("sweep_claims", [0, 12, 10_000])
def test_file_conflict_resolution_matches_sequential_load(
    spark, monkeypatch, sweep_claims
):
    rng = random.Random(5)
    ids_by_file = {
        file_id: {100 + file_id, 101 + file_id, 200 + file_id, 201 + file_id}
        for file_id in range(5)
    }
    ids_by_file |= {file_id: set(rng.sample(range(24), 3)) for file_id in range(5, 25)}
    loaded_ids, rejected_files = set(), []
    for file_id, ids in ids_by_file.items():
        if loaded_ids & ids:
            rejected_files.append((file_id,))
        else:
            loaded_ids |= ids

    monkeypatch.setattr(deliveries, "SWEEP_CLAIMS", sweep_claims)
    ids, file_ids = map(
        list,
        zip(
            *[
                (movement_id, file_id)
                for file_id, ids in ids_by_file.items()
                for movement_id in ids
            ]
        ),
    )
    assert (
        collect_sorted_rows(
            deliveries.find_conflicting_files(
                make_df(spark, movement_id=ids, file_id=file_ids)
            )
        )
        == rejected_files
    )


@pytest.mark.parametrize(
    ("records", "message"),
    [
        (["3,"], "not_null"),
        (["x,Swap"], "integer"),
        (["3,Swap", "03,Swap"], "twice"),
        (["3,Swap", "1,Other"], "twice"),
    ],
)
def test_invalid_product_fails_entire_load(spark, database, records, message):
    with pytest.raises(ConstraintError, match=message):
        database.load_products(
            table(spark, "movement_lines", make_line_rows({1: ["header", *records]}))
        )
    assert collect_sorted_rows(database.folder.read("products")) == collect_sorted_rows(
        make_products_df(spark)
    )


def test_interrupted_or_repeated_merge_inserts_rows_exactly_once(spark, database):
    postings = [
        make_posting(3),
        make_posting(4, amount="2"),
        make_posting(5),
        make_posting(5),
        make_posting(6, currency="EUR", product_id=None),
    ]
    feed = table(spark, "movement_feed", postings)
    with stop_before_completing():
        database.merge_feed(feed)
    outcomes = [
        dict(collect_sorted_rows(database.merge_feed(feed), "movement_id", "outcome"))
        for _ in range(2)
    ]
    assert outcomes[0] == {
        3: "already_stored",
        4: "conflict",
        5: "inserted",
        6: "invalid",
    }
    assert outcomes[1] == outcomes[0] | {5: "already_stored"}
    assert collect_sorted_rows(
        database.folder.read("movements"), "movement_id", "amount"
    ) == [(3, 1), (4, 1), (5, 1)]
    assert collect_sorted_rows(
        database.folder.read("quarantine"), "movement_id", "fault"
    ) == [(4, None), (6, "currency: domain")]


def test_conflicting_feed_records_do_not_create_duplicate_ids(spark, database):
    database.merge_feed(
        table(
            spark,
            "movement_feed",
            [make_posting(5, amount="1"), make_posting(5, amount="2")],
        )
    )
    assert collect_sorted_rows(database.folder.read("movements"), "movement_id") == [
        (3,),
        (4,),
        (5,),
    ]


def test_backdated_posting_updates_later_balances_exactly_once(spark, tmp_path):
    ledger = table(
        spark,
        "movements",
        [make_movement(1, "2024-01-01", "10"), make_movement(2, "2024-01-03", "5")],
    )
    feed = table(
        spark,
        "movement_feed",
        [
            make_posting(1),
            *[make_posting(3, value_date="2024-01-02", amount="0.5")] * 2,
        ],
    )
    position = DailyPosition(spark, tmp_path)
    position.rebuild(ledger)
    with stop_before_completing():
        position.apply(feed, ledger)
    balances = [10, Decimal("10.5"), Decimal("15.5")]
    for changes in (["unchanged", "inserted", "updated"], ["unchanged"] * 3):
        assert collect_sorted_rows(
            position.apply(feed, ledger), "balance", "row_change"
        ) == list(zip(balances, changes))


def test_dashboard_visuals_match_sql_after_interrupted_refresh(spark, tmp_path):
    tables_dir = write_tables(tmp_path, build_edge_case_tables())
    assert (
        main(["dashboard", "--tables", tables_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    movements, products = read_tables(spark, tables_dir, "movements", "products")
    with stop_before_completing():
        refresh_dashboard(
            movements.filter("currency = 'USD'"), products, tmp_path / "out"
        )
    published = TableFolder(spark, tmp_path / "out").current()
    for name in VISUALS:
        assert_matches_sql(published.read(name), sql_statements()[name], tables_dir)


def test_dashboard_refresh_with_custom_filters_replaces_registered_tables(
    spark, tmp_path
):
    movements = [
        make_movement(1, "2024-01-01", "10"),
        make_movement(2, "2024-01-02", "4", direction="egreso"),
    ]
    movements += [
        make_movement(3, "2024-01-02", currency="USD"),
        make_movement(4, "2024-01-02", product_id=2),
    ]
    tables_dir = write_tables(
        tmp_path,
        {
            "movements": movements,
            "products": [{"product_id": 1, "product_name": "Repo"}],
        },
    )
    command = [
        "dashboard",
        "--tables",
        tables_dir,
        "--output",
        str(tmp_path / "out"),
        "--register-as",
        "board",
    ]
    assert main([*command, "--end", "2024-01-01"]) == 0
    assert collect_sorted_rows(spark.table("board.detail"), "movement_id") == [(1,)]
    assert (
        main(
            [
                *command,
                "--currency",
                "PEN",
                "--product",
                "Repo",
                "--start",
                "2024-01-02",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.table("board.detail"), "filter_id", "movement_id"
    ) == [(0, 2)]
    assert collect_sorted_rows(
        spark.table("board.critical_days"), "net_flow", "balance", "severity_rank"
    ) == [(-4, -4, 1)]
    assert collect_sorted_rows(spark.table("board.currency_totals")) == [
        (0, "PEN", 0, 4, -4),
        (0, "USD", 0, 0, 0),
    ]


def test_cli_lists_and_runs_named_queries(spark, data_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "liquidity_position" in capsys.readouterr().out
    path_args = [
        "--tables",
        str(data_dir / "sf0.001"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["query", "currency_totals", *path_args]) == 0
    assert sorted(pq.read_table(tmp_path / "out")["currency"].to_pylist()) == [
        "PEN",
        "USD",
    ]
