"""Tests for cleaning and report sheets, using a synthetic export small enough to verify by hand."""

import csv
from decimal import Decimal

import pytest

from cashtide.conventions import NO_ALERTS
from cashtide.operators import cleaning, constraints
from cashtide.operators.alerts import alerts_or_placeholder, liquidity_alerts
from cashtide.operators.counterparties import counterparty_report, top_counterparties
from cashtide.operators.coverage import business_calendar
from cashtide.operators.filters import slice_movements
from cashtide.operators.flows import ACTIVITY_MEASURES, DAILY_KEYS, aggregate_flows
from cashtide.operators.liquidity import daily_report
from cashtide.operators.products import product_inflow_ticket, product_summary
from cashtide.operators.review import duplicate_id_review
from cashtide.scaling.scratch import checkpoint_frame
from cashtide.schemas import MOVEMENT_COLUMNS
from tests.support import (
    make_products_df,
    day,
    make_movement,
    make_raw_row,
    collect_sorted_rows,
    table,
)

SAMPLE_EXPORT_CSV = """\
1,2024-01-01,1,ingreso,100.00,PEN,A,first copy wins
1.0,2024-01-01,1,ingreso,999.00,PEN,A,duplicate
2,2024-01-01,1," EGRESO ",30.01," pen",B,needs normalising
3,2024-01-02,2,egreso,,PEN,A,first copy is invalid
3,2024-01-02,2,egreso,70.00,PEN,A,so id 3 vanishes
4,2024-01-02,2,egreso,abc,PEN,A,bad amount
5,2024-01-02,99,egreso,50.00,PEN,B,unknown product
6,2024-01-07,2,ajuste,25.00,PEN,,Sunday with unknown direction
7,2024-01-08,2,ingreso,40.00,USD,A,Monday
8,2024-02-29,2,ingreso,10.00,PEN,C,leap day
,2024-02-29,2,egreso,10.00,PEN,C,null id and the day nets to zero
x,2024-02-29,2,egreso,5.00,PEN,C,an unreadable id repeats the null one
9,,1,ingreso,1.00,PEN,A,no date
10,2025-01-01,2,egreso,20.00,EUR,D,another currency
"""


@pytest.fixture(scope="module")
def raw(spark):
    records = csv.DictReader(SAMPLE_EXPORT_CSV.splitlines(), MOVEMENT_COLUMNS)
    normalized = [
        {name: value or None for name, value in record.items()} for record in records
    ]
    raw_rows = [
        make_raw_row(order, **record) for order, record in enumerate(normalized)
    ]
    return table(spark, "raw_movements", raw_rows).repartition(5)


@pytest.fixture(scope="module")
def ledger(spark, raw):
    return checkpoint_frame(
        cleaning.clean_movements(raw, make_products_df(spark), strict=True)
    )


def test_cleaning_audit_reconciles_all_rows(raw, ledger):
    assert collect_sorted_rows(cleaning.cleaning_audit(raw)) == [(14, 3, 2, 0, 1, 6, 8)]
    assert collect_sorted_rows(
        cleaning.rejected_movements(raw), "ingest_order", "reason"
    ) == [
        (1, "duplicate"),
        (3, "incomplete"),
        (4, "duplicate"),
        (5, "bad_amount"),
        (11, "duplicate"),
        (12, "incomplete"),
    ]
    assert collect_sorted_rows(ledger, "movement_id") == [
        (1,),
        (2,),
        (5,),
        (6,),
        (7,),
        (8,),
        (10,),
        (None,),
    ]


def test_duplicate_review_flags_id_lost_to_invalid_first_record(raw):
    assert collect_sorted_rows(duplicate_id_review(raw), "movement_id", "lost") == [
        (1, False),
        (3, True),
    ]


def test_cleaning_is_idempotent(spark, ledger):
    string_df = ledger.selectExpr(
        "0 AS ingest_order", *[f"string({name}) AS {name}" for name in MOVEMENT_COLUMNS]
    )
    assert collect_sorted_rows(
        cleaning.clean_movements(string_df, make_products_df(spark))
    ) == collect_sorted_rows(ledger)


def test_daily_sheet(ledger):
    assert [",".join(map(str, row)) for row in daily_report(ledger).collect()] == [
        "2024-01-01,PEN,100.00,30.01,69.99,2,69.99",
        "2024-01-02,PEN,0.00,50.00,-50.00,1,19.99",
        "2024-01-07,PEN,0.00,0.00,-25.00,1,-5.01",
        "2024-01-08,USD,40.00,0.00,40.00,1,40.00",
        "2024-02-29,PEN,10.00,10.00,0.00,1,-5.01",
        "2025-01-01,EUR,0.00,20.00,-20.00,1,-20.00",
    ]


def test_alerts_trigger_on_net_flow_not_balance(ledger):
    alerts = alerts_or_placeholder(liquidity_alerts(ledger)).collect()
    assert [f"{row.value_date} {row.balance}" for row in alerts] == [
        "2024-01-02 19.99",
        "2024-01-07 -5.01",
    ]
    assert collect_sorted_rows(
        alerts_or_placeholder(liquidity_alerts(ledger, "USD"))
    ) == [(None, None, None, NO_ALERTS)]


def test_avg_amount_differs_from_inflow_ticket(ledger):
    assert product_summary(ledger).first().avg_amount == Decimal("65.00")
    assert product_inflow_ticket(ledger).first().inflow_ticket == Decimal("50.00")


def test_only_database_ranking_includes_null_counterparty(ledger):
    assert [row.counterparty for row in top_counterparties(ledger).collect()] == [
        "A",
        "B",
        None,
        "C",
        "D",
    ]
    assert [row.counterparty for row in counterparty_report(ledger, n=3).collect()] == [
        "A",
        "B",
        "C",
    ]


def test_rollup_of_daily_totals_matches_direct_aggregation(ledger):
    daily_df = aggregate_flows(ledger, DAILY_KEYS, ACTIVITY_MEASURES)
    assert collect_sorted_rows(
        aggregate_flows(daily_df, ["currency"])
    ) == collect_sorted_rows(aggregate_flows(ledger, ["currency"]))


def test_strict_cleaning_raises_on_invalid_date_even_with_invalid_amount(spark):
    raw = table(
        spark,
        "raw_movements",
        [make_raw_row(1, "1", value_date="2024-02-30", amount="abc")],
    )
    with pytest.raises(cleaning.UnreadableDateError, match="2024-02-30"):
        cleaning.clean_movements(raw, strict=True)


def test_strict_cleaning_ignores_invalid_dates_in_duplicate_and_incomplete_rows(spark):
    records = [
        make_raw_row(1, "1"),
        make_raw_row(2, "1", value_date="soon"),
        make_raw_row(3, "2", value_date="soon", currency=None),
    ]
    assert (
        cleaning.clean_movements(
            table(spark, "raw_movements", records), strict=True
        ).count()
        == 1
    )


def test_constraint_checks_accept_custom_columns_and_row_keys(spark):
    records = [
        make_movement(1),
        make_movement(2, product_id=None, currency="USD"),
        make_movement(3, currency=None),
    ]
    movements_df = table(spark, "movements", records)
    null_violations_df = constraints.check_not_null(
        movements_df, ["product_id", "currency"], row_key=["movement_id"]
    )
    assert collect_sorted_rows(null_violations_df) == [
        (2, "product_id", "not_null"),
        (3, "currency", "not_null"),
    ]
    domain_violations_df = constraints.check_domain(
        movements_df, {"currency": ["PEN"]}, ["movement_id"]
    )
    assert collect_sorted_rows(domain_violations_df) == [
        (2, "currency", "domain", "USD")
    ]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, 8),
        ({"currencies": [], "product_ids": []}, 8),
        ({"currencies": ["USD", "EUR"]}, 2),
        ({"product_ids": [1]}, 2),
        ({"start": day("2024-02-29")}, 3),
        ({"end": day("2024-01-02")}, 3),
    ],
)
def test_each_slice_filter_is_optional(ledger, filters, expected):
    assert slice_movements(ledger, **filters).count() == expected


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2024-01-01", "2024-12-31", 262),
        ("2024-01-06", "2024-01-07", 0),
        ("2024-02-01", "2024-01-01", 0),
    ],
)
def test_business_calendar(spark, start, end, expected):
    assert business_calendar(spark, day(start), day(end)).count() == expected
