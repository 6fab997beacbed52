"""Test helpers for building small tables and comparing results with reference SQL."""

import datetime
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cashtide.conventions import MOVEMENT_HEADERS
from cashtide.scaling import joins
from cashtide.schemas import TABLES
from cashtide.sources.filesystem import FileSystem

MOVEMENT_CSV_HEADER = ",".join(MOVEMENT_HEADERS)
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_movement(
    movement_id, value_date="2024-01-01", amount="1", **overrides
) -> dict:
    defaults = {
        "product_id": 1,
        "direction": "ingreso",
        "currency": "PEN",
        "counterparty": "A",
        "description": None,
    }
    return (
        {
            "movement_id": movement_id,
            "value_date": day(str(value_date)),
            "amount": Decimal(amount),
        }
        | defaults
        | overrides
    )


def make_posting(movement_id, posted_at="2024-01-01 09:00", **overrides) -> dict:
    return {
        **make_movement(movement_id, **overrides),
        "posted_at": datetime.datetime.fromisoformat(str(posted_at)),
    }


def make_raw_row(ingest_order, movement_id, **overrides) -> dict:
    defaults = {
        "value_date": "2024-01-01",
        "product_id": "1",
        "direction": "ingreso",
        "amount": "1",
        "currency": "PEN",
    }
    received_at = datetime.datetime(2024, 1, 1, 9)
    return {
        "ingest_order": ingest_order,
        "received_at": received_at,
        "movement_id": movement_id,
        **defaults,
        **overrides,
    }


def make_line_rows(files: dict[int, list[str]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), TABLES[name])


def make_products_df(spark: SparkSession) -> DataFrame:
    return make_df(spark, product_id=[1, 2], product_name=["Overnight", "Repo"])


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def database(data_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_completing() -> Iterator[None]:
    """Simulate a worst-case job failure, after all data is written but before the completion marker is created."""
    with mock.patch.object(
        FileSystem, "create_text", side_effect=Stopped
    ), pytest.raises(Stopped):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily set Spark config options. They are unset on exit, so only pass ones the session leaves at default."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and tune salting so that it triggers on small datasets."""
    overrides = {
        "SMALL_ESTIMATE_BYTES": -1,
        "BROADCAST_BYTES": -1,
        "KEY_SAMPLE": 0.5,
        "ROWS_PER_SALT": 10,
    }
    with mock.patch.multiple(joins, **overrides), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def sort_rows(records) -> list[tuple]:
    return sorted(
        map(tuple, records),
        key=lambda record: [(value is None, value) for value in record],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert that the schema and rows match DuckDB's result, including row order if ``sql`` ends with ORDER BY."""
    expected = database(data_dir).sql(sql)
    expected_types = [
        SPARK_TYPES.get(name, name)
        for name in (str(dtype).lower() for dtype in expected.types)
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))

    actual_rows = list(map(tuple, df.collect()))
    expected_rows = expected.fetchall()
    if not re.search(r"ORDER BY [^()]*$", sql):
        actual_rows = sort_rows(actual_rows)
        expected_rows = sort_rows(expected_rows)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-6) if isinstance(value, float) else value
    )
