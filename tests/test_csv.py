"""Tests for CSV I/O, checked against Python's csv reader and writer. The malformed lines are synthetic."""

import csv
import gzip
import random
from pathlib import Path

import pytest

from cashtide.cli import main
from cashtide.conventions import MOVEMENT_HEADERS
from cashtide.jobs.database import run_database_reports
from cashtide.jobs.export import export_ledger, read_export
from cashtide.jobs.intake import publish_raw_records
from cashtide.sources.csv_files import read_lines, read_movements_csv
from cashtide.sources.csv_records import parse_by_header, split_fields
from cashtide.sources.publishing import TableFolder
from tests.support import (
    MOVEMENT_CSV_HEADER,
    make_products_df,
    make_df,
    make_line_rows,
    make_movement,
    get_query_plan,
    collect_sorted_rows,
    settings,
    table,
)

EDGE_CASE_FRAGMENTS = [
    '"',
    '"',
    ",",
    "\\",
    " ",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "\x00",
    "ñ",
    "#",
    "'",
    "NA",
    "a",
]


def generate_random_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 6)))
        for _ in range(count)
    ]


def test_split_fields_returns_null_for_stray_or_unclosed_quotes(spark):
    long_field = 'say ""hi"", ' * 20_000
    cases = {
        "": [""],
        ",": ["", ""],
        '"",""""': ["", '"'],
        ' a\\,"b\\",': [" a\\", "b\\", ""],
        f'"{long_field}"': [long_field.replace('""', '"')],
        **dict.fromkeys(['"a', 'a"', 'a"b"', '"a"b', ' "a"', '"a" ,b', '"""', 'a""b']),
    }
    assert (
        dict(
            make_df(spark, line=list(cases))
            .select("line", split_fields("line"))
            .collect()
        )
        == cases
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"\ufeff{MOVEMENT_CSV_HEADER}\r\n1,2024-01-01,1,ingreso,5,PEN,NA,last\r\n",
        "utf-8",
        newline="",
    )
    (tmp_path / "b.csv").write_text(
        '"monto",extra,id_movimiento\n\n7,x,2\n8,"x,3\n9,x,4,5\n10'
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"id_movimiento\n6\n"))
    actual_df = read_movements_csv(spark, str(tmp_path))
    assert actual_df.columns == ["file_id", "line_no", *MOVEMENT_HEADERS.values()]
    records = collect_sorted_rows(
        actual_df,
        "file_id",
        "line_no",
        "movement_id",
        "amount",
        "counterparty",
        "description",
    )
    assert [(Path(file).name, *rest) for file, *rest in records] == [
        ("a.csv", 2, "1", "5", None, "last"),
        ("b.csv", 3, "2", "7", None, None),
        ("b.csv", 6, None, "10", None, None),
        ("c.csv.gz", 2, "6", None, None, None),
    ]


def test_malformed_lines_are_quarantined_with_line_numbers(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'monto,fecha\n1,"unclosed\n2,fine\n3,"also unclosed\n4,x,too many\n'
    )
    published = publish_raw_records(
        read_lines(spark, str(tmp_path / "in.csv")), tmp_path / "out"
    )
    assert collect_sorted_rows(published.read("raw_records"), "line_no", "amount") == [
        (3, "2")
    ]
    assert collect_sorted_rows(
        published.read("set_aside_lines"), "line_no", "reason", "line_text"
    ) == [
        (2, "broken_quoting", '1,"unclosed'),
        (4, "broken_quoting", '3,"also unclosed'),
        (5, "too_many_fields", "4,x,too many"),
    ]


def test_multiline_read_preserves_order_and_line_breaks_across_splits(spark, tmp_path):
    records = [
        list(record)
        for record in zip(
            generate_random_texts(800, 1),
            map(str, range(800)),
            generate_random_texts(800, 2),
        )
    ]
    with open(tmp_path / "in.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(records)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines = read_lines(spark, str(tmp_path), multiline=True)
    assert [
        row[0]
        for row in lines.orderBy("line_no").select(split_fields("line_text")).collect()
    ] == records


def test_reads_long_multiline_record_and_counts_continuation_lines(spark, tmp_path):
    description = "\n".join(["77,5000,not a movement"] * 70_000)
    (tmp_path / "in.csv").write_text(
        f'id_movimiento,monto,descripcion\n1,10,"{description}"\n2,20,"a\n3,30,"b"\n4,40,c"\n'
    )
    published = publish_raw_records(
        read_lines(spark, str(tmp_path / "in.csv"), multiline=True), tmp_path / "out"
    )
    assert collect_sorted_rows(
        published.read("raw_records"), "line_no", "description"
    ) == [(2, description), (70_003, "b")]
    assert collect_sorted_rows(
        published.read("files"), "n_records", "n_set_aside", "n_joined"
    ) == [(2, 2, 69_999)]


def test_stray_quotes_do_not_merge_records_and_malformed_products_are_reported(
    spark, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    products_path = tmp_path / "products.csv"
    landing_dir.mkdir()
    lines = [
        f"{n},2024-01-01,,ingreso,{n},PEN,A,{description}"
        for n, description in {10: '"x', 20: "ok", 40: 'pipe 5"'}.items()
    ]
    (landing_dir / "in.csv").write_text("\n".join([MOVEMENT_CSV_HEADER, *lines]))
    products_path.write_text('producto_id,nombre_producto\n1,Repo\n2,Bono 5" serie\n')

    input_args = ["--ledger", str(landing_dir), "--products", str(products_path)]
    assert (
        main(
            [
                "report",
                *input_args,
                "--output",
                str(tmp_path),
                "--run-date",
                "2024-03-01",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    report = TableFolder(spark, tmp_path / "2024-03-01")
    assert "1 rows loaded, 0 removed; 2 lines set aside, 0 joined" in stdout
    assert "1 products loaded; 1 lines set aside" in stdout
    assert collect_sorted_rows(report.read("detail"), "amount") == [(20,)]
    assert collect_sorted_rows(
        report.read("set_aside_product_lines"), "line_no", "line_text"
    ) == [(3, '2,Bono 5" serie')]

    assert (
        main(["load", "--ledger", str(landing_dir), "--database", str(tmp_path / "db")])
        == 0
    )
    assert collect_sorted_rows(
        TableFolder(spark, tmp_path / "db").read("load_log"), "status", "n_records"
    ) == [("invalid", 3)]
    assert (
        main(
            ["ingest", "--landing", str(landing_dir), "--output", str(tmp_path / "raw")]
        )
        == 0
    )
    assert collect_sorted_rows(
        TableFolder(spark, tmp_path / "raw").read("files"), "n_records", "n_set_aside"
    ) == [(1, 2)]


def test_header_parsing_plan_has_no_sort(spark):
    lines = table(
        spark, "movement_lines", make_line_rows({1: [MOVEMENT_CSV_HEADER, "1"]})
    )
    assert "Sort" not in get_query_plan(parse_by_header(lines))


@pytest.fixture(scope="module")
def troublesome_ledger(spark):
    texts = zip(
        generate_random_texts(400, 3), [None, "", *generate_random_texts(398, 4)]
    )
    amounts = ["0", "-0.01", "9999999999999.99", "100000"]
    records = [
        make_movement(
            index,
            f"2024-01-{28 - index % 28:02d}",
            amounts[index % 4],
            counterparty=name,
            description=description,
        )
        for index, (name, description) in enumerate(texts)
    ]
    return table(spark, "movements", records)


def test_export_is_sorted_by_date_and_round_trips(
    spark, tmp_path, troublesome_ledger, fixed_partitions
):
    export_ledger(
        table(spark, "movements", [make_movement(-1)]),
        make_products_df(spark),
        tmp_path,
    )
    export_dir = Path(
        export_ledger(troublesome_ledger, make_products_df(spark), tmp_path)
    )
    assert collect_sorted_rows(read_export(spark, tmp_path)) == collect_sorted_rows(
        troublesome_ledger.replace("", None)
    )
    assert collect_sorted_rows(
        read_export(spark, tmp_path, "products")
    ) == collect_sorted_rows(make_products_df(spark))

    files = sorted((export_dir / "movements").glob("*.csv"))
    records = []
    for path in files:
        with open(path, encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == list(MOVEMENT_HEADERS)
        records += data_rows
    assert len(files) > 1
    assert [record[1] for record in records] == sorted(record[1] for record in records)
    assert {record[4] for record in records} == {
        "0.00",
        "-0.01",
        "9999999999999.99",
        "100000.00",
    }


def test_export_loads_into_new_database(spark, tmp_path, troublesome_ledger):
    export_dir = export_ledger(
        troublesome_ledger, make_products_df(spark), tmp_path / "export"
    )
    snapshot = run_database_reports(
        spark,
        f"{export_dir}/movements",
        tmp_path / "db",
        f"{export_dir}/products",
        multiline=True,
    )
    assert collect_sorted_rows(snapshot.read("movements")) == collect_sorted_rows(
        troublesome_ledger.replace("", None)
    )
    newline_count = sum(
        str(value).count("\n")
        for row in collect_sorted_rows(troublesome_ledger)
        for value in row
    )
    assert (
        sum(n for _, n in collect_sorted_rows(snapshot.read("joined_lines")))
        == newline_count
    )
