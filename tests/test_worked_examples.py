"""Test operators on small inputs with hand-computed expected results."""

import datetime

from cashtide.operators.constraints import check_primary_key
from cashtide.operators.counterparties import monthly_top_counterparties
from cashtide.operators.postings import intraday_liquidity_low
from cashtide.operators.products import weekly_product_flow
from tests.support import (
    make_products_df,
    day,
    make_movement,
    make_posting,
    make_raw_row,
    collect_sorted_rows,
    table,
)


def test_weeks_run_monday_to_sunday_across_year_boundary(spark):
    records = [
        make_movement(1, "2024-12-29", "1"),
        make_movement(2, "2024-12-30", "100"),
        make_movement(3, "2025-01-05", "30", direction="egreso"),
        make_movement(4, "2025-01-01", "5", direction=None),
        make_movement(5, "2025-01-01", "7", currency="USD"),
        make_movement(6, "2025-01-06", "9", product_id=2),
        make_movement(7, "2025-01-06", "1000", product_id=99),
    ]
    assert list(
        map(
            tuple,
            weekly_product_flow(
                table(spark, "movements", records), make_products_df(spark)
            ).collect(),
        )
    ) == [
        (day("2024-12-23"), "Overnight", "PEN", 1),
        (day("2024-12-30"), "Overnight", "PEN", 65),
        (day("2024-12-30"), "Overnight", "USD", 7),
        (day("2025-01-06"), "Repo", "PEN", 9),
    ]


def test_primary_key_check_compares_as_integers_and_reports_all_duplicates(spark):
    keys = ["7", " 007", "7.0", "7.0", None, None, "8"]
    raw_df = table(
        spark, "raw_movements", [make_raw_row(i, key) for i, key in enumerate(keys)]
    )
    assert collect_sorted_rows(check_primary_key(raw_df, "movement_id")) == [
        (0, "repeated_key", "7"),
        (1, "repeated_key", " 007"),
        (4, "null_key", None),
        (5, "null_key", None),
    ]


def test_previous_rank_can_exceed_top_n_and_requires_consecutive_months(spark):
    volumes_by_month = {
        1: {"A": 9, "B": 5, "C": 5, "D": 1},
        2: {"C": 8, "E": 8, "A": 2},
        4: {"C": 3},
    }
    entries = [
        (month, name, volume)
        for month, volumes in volumes_by_month.items()
        for name, volume in volumes.items()
    ]
    records = [
        make_movement(i, f"2024-0{month}-10", str(volume), counterparty=name)
        for i, (month, name, volume) in enumerate(entries)
    ]
    assert collect_sorted_rows(
        monthly_top_counterparties(table(spark, "movements", records), n=2).drop(
            "currency"
        )
    ) == [
        ("2024-01", 1, "A", 9, None),
        ("2024-01", 2, "B", 5, None),
        ("2024-02", 1, "C", 8, 3),
        ("2024-02", 2, "E", 8, None),
        ("2024-04", 1, "C", 3, None),
    ]


def test_intraday_low_nets_simultaneous_postings_and_reports_earliest_timestamp(spark):
    flows = [
        ("09:00", 10),
        ("09:00:30", -25),
        ("10:00", -100),
        ("10:00", 110),
        ("11:00", -10),
        ("12:00", 20),
    ]
    postings = [
        make_posting(i, f"2024-01-01 {time}", amount=str(net_flow))
        for i, (time, net_flow) in enumerate(flows)
    ]
    postings += [postings[1], make_posting(9, "2024-01-02 08:00", amount="3")]
    assert collect_sorted_rows(
        intraday_liquidity_low(table(spark, "movement_feed", postings))
    ) == [
        ("PEN", day("2024-01-01"), -15, datetime.datetime(2024, 1, 1, 9, 0, 30), 5, 15),
        ("PEN", day("2024-01-02"), 3, datetime.datetime(2024, 1, 2, 8), 3, 0),
    ]
