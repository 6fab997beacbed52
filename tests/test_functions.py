"""Tests for column functions, checked against plain Python. The malformed numbers and dates are synthetic."""

import datetime
import itertools
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from cashtide.functions.calendar import month_key, month_phase, week_start
from cashtide.functions.money import (
    format_money,
    liquidity_status,
    mean_amount,
    round_money,
    safe_ratio,
)
from cashtide.functions.parsing import parse_amount, parse_date, parse_id, parse_integer
from cashtide.functions.text import clean_currency, clean_direction, describe_movement
from tests.support import day, make_df, settings

NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
MANTISSAS = [
    "0",
    "0.0",
    "7",
    "007",
    "7.",
    "7.0",
    ".7",
    "70",
    "1.005",
    "0.995",
    "0.004",
    "0.5",
    "10.10",
]
MANTISSAS += [
    "9999999999999.994",
    "9999999999999.995",
    "9223372036854775807",
    "9223372036854775808",
]
MANTISSAS += [
    "9223372036854775807.0",
    "7." + "0" * 60,
    "7." + "0" * 60 + "1",
    "0" * 60 + "7",
    "1" + "0" * 45,
]
EXPONENTS = [
    "",
    "e0",
    "E+1",
    "e-1",
    "e-3",
    "e12",
    "e18",
    "e50",
    "e-45",
    "e000001",
    "e99999",
    "e-99999",
]
NUMERIC_STRINGS = [
    "".join(parts) for parts in itertools.product(["", "+", "-"], MANTISSAS, EXPONENTS)
]
NUMERIC_STRINGS += [
    "",
    " ",
    ".",
    "-",
    "e5",
    "1e",
    "1,000",
    "1 0",
    "0x1F",
    "1d",
    "1f",
    "1L",
    "NaN",
    "inf",
    "--1",
    "1_0",
]
NUMERIC_STRINGS += ["\u0663", "\uff17", "\u00a07", "7\u2028", "\x017", "7\x00"]
NUMERIC_STRINGS += [" \t\n\x0b\f\r7 \t\n\x0b\f\r", "7.0\n", "7e0\r\n", "7\n8"]


def evaluate_expressions(spark, values: list, *expressions) -> list:
    rows = make_df(spark, value=values).select(*expressions).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def parse_number_in_python(text: str) -> tuple:
    if not NUMBER_PATTERN.fullmatch(text):
        return None, None, None
    value = Decimal(text)
    int_value = (
        int(value) if -(2**63) <= value < 2**63 and value == int(value) else None
    )
    amount = (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP) if abs(value) < 10**14 else value
    )
    return (
        None if re.search("[.eE]", text) else int_value,
        int_value,
        amount if abs(amount) < 10**13 else None,
    )


@pytest.mark.parametrize("legacy", [False, True])
def test_numbers_are_parsed_exactly(spark, legacy):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": not legacy,
            "spark.sql.parser.escapedStringLiterals": legacy,
        },
    ):
        actual = evaluate_expressions(
            spark,
            NUMERIC_STRINGS,
            parse_integer("value"),
            parse_id("value"),
            parse_amount("value"),
        )
    assert dict(zip(NUMERIC_STRINGS, actual)) == {
        text: parse_number_in_python(text) for text in NUMERIC_STRINGS
    }


def test_extreme_exponents_do_not_hang_or_raise(spark):
    texts = [
        "1e-999999999",
        "1e2147483647",
        "0e99999999999999999999",
        "1e-99999999999999999999",
    ]
    actual = evaluate_expressions(
        spark, texts, parse_id("value"), parse_amount("value")
    )
    assert actual == [(None, 0), (None, None), (0, 0), (None, 0)]


def test_parse_date_requires_valid_date_in_exact_format(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024-01",
        "2024-01-05\n",
        " 2024-01-05",
        "2024-01-05T00",
    ]
    invalid += ["\uff12\uff10\uff12\uff14-01-05"]
    assert evaluate_expressions(spark, valid + invalid, parse_date("value")) == [
        *map(day, valid),
        *[None] * len(invalid),
    ]


def test_parse_date_with_custom_format(spark):
    assert evaluate_expressions(
        spark, ["05/01/2024", "31/02/2024"], parse_date("value", "dd/MM/yyyy")
    ) == [day("2024-01-05"), None]


def test_label_cleaning_only_normalizes_case_and_trims_whitespace(spark):
    value = col("value")
    labels = ["\u00a0 Pen\t\u3000", " ", " Nota  Crédito\n", None]
    actual = evaluate_expressions(
        spark, labels, clean_direction(value), clean_currency(value)
    )
    assert actual == [
        ("pen", "PEN"),
        ("", ""),
        ("nota  crédito", "NOTA  CRÉDITO"),
        (None, None),
    ]


def test_description_concatenates_non_null_names(spark):
    names = make_df(
        spark,
        product=["Repo", "Repo", None, None, ""],
        party=["A", None, "A", None, ""],
    )
    assert [
        row[0] for row in names.select(describe_movement("product", "party")).collect()
    ] == [
        "Repo - A",
        "Repo",
        "A",
        None,
        " - ",
    ]


def test_calendar_keys(spark):
    dates = [day("2024-01-07"), day("2025-01-01"), day("2024-02-27")]
    assert evaluate_expressions(
        spark, dates, week_start("value"), month_key("value"), month_phase("value")
    ) == [
        (datetime.date(2024, 1, 1), "2024-01", "middle"),
        (datetime.date(2024, 12, 30), "2025-01", "opening"),
        (datetime.date(2024, 2, 26), "2024-02", "closing"),
    ]


@pytest.mark.parametrize(
    ("total", "count", "half_up", "half_even"),
    [
        ("130.01", 2, "65.01", "65.00"),
        ("-130.01", 2, "-65.01", "-65.00"),
        ("0.03", 2, "0.02", "0.02"),
        ("100", 20001, "0", "0"),
    ],
)
def test_mean_amount_avoids_double_rounding(spark, total, count, half_up, half_even):
    totals = spark.sql(
        f"SELECT CAST({total} AS DECIMAL(38, 2)) AS total, {count}L AS n"
    )
    actual = totals.select(
        mean_amount("total", "n"), mean_amount("total", "n", "half_even")
    ).first()
    assert tuple(actual) == (Decimal(half_up), Decimal(half_even))


def test_unknown_rounding_mode_raises(spark):
    with pytest.raises(ValueError, match="rounding"):
        round_money(lit(1), "up")


def test_safe_ratio_and_liquidity_status(spark):
    actual = evaluate_expressions(
        spark,
        [-1, 0],
        safe_ratio(lit(1), "value"),
        liquidity_status(col("value"), "LOW"),
    )
    assert actual == [(-1, "LOW"), (None, "OK")]


def test_format_money_aligns_without_truncating(spark):
    values = [
        Decimal(text)
        for text in ("0.00", "-0.05", "-1234567.80", "12345678901234567890.12")
    ]
    actual = evaluate_expressions(
        spark,
        values,
        *[format_money("value", lit(currency)) for currency in ("PEN", "USD", "EUR")],
    )
    assert actual == [
        tuple(f"{symbol}{value:18,.2f}" for symbol in ("S/ ", "$  ", "EUR"))
        for value in values
    ]
