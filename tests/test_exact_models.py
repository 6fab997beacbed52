"""Check alias groups, outliers and regimes against brute-force implementations. The misspelled names are synthetic."""

import datetime
import random
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, count, pairwise
from os.path import commonprefix
from unittest import mock

import pyarrow.parquet as pq
import pytest

from cashtide.models import outliers
from cashtide.models.regimes import detect_liquidity_regimes
from cashtide.operators.aliases import counterparty_alias_groups
from tests.support import (
    day,
    make_df,
    sort_rows,
    make_movement,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def sample(data_dir) -> list[dict]:
    return pq.read_table(data_dir / "sf0.001" / "movements.parquet").to_pylist()


def is_within_one_edit(a: str, b: str) -> bool:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def brute_force_alias_groups(movements: list[dict]) -> list[tuple]:
    rows_with_counterparty = [
        row for row in movements if row["counterparty"] is not None
    ]
    name_counts = Counter(row["counterparty"] for row in rows_with_counterparty)
    normalized = {
        name: re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).lower()).strip()
        for name in name_counts
    }
    groups = {name: {name} for name in name_counts}
    for a, b in combinations(name_counts, 2):
        if normalized[a] == normalized[b] or (
            min(len(normalized[a]), len(normalized[b])) >= 12
            and is_within_one_edit(normalized[a], normalized[b])
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sort_rows(
        (
            name,
            min(group, key=lambda member: (-name_counts[member], member)),
            len(group),
            sum(
                row["amount"]
                for row in rows_with_counterparty
                if row["counterparty"] in group
            ),
        )
        for name, group in groups.items()
    )


def test_alias_groups_match_brute_force(spark, sample):
    rng = random.Random(3)
    names = [
        None,
        "",
        " ",
        "\u00a0",
        "Caja Ñandú",
        " CAJA\u00a0 N\u0303ANDU\u0301\t",
        "Caja Nandú",
    ]
    names += [
        "eleven long",
        "eleven lung",
        "twelve longs",
        "twelve lungs",
        "twelve long",
    ]
    names += ["twelve longs!", "twelve lnogs"]
    names += [
        "smile \U0001f600 of twelve",
        "smile x of twelve",
        "smile  of twelve",
        "x" * 3000,
        "x" * 2999 + "y",
    ]
    names += ["chain " + "b" * step + "a" * (20 - step) for step in range(21)]
    names += [
        "random name " + "".join(rng.choices("abc", k=rng.randint(4, 7)))
        for _ in range(150)
    ]
    counterparties = [*names, *rng.choices(names, k=200)]
    movements = sample + [
        make_movement(index, amount=index - 50, counterparty=name)
        for index, name in enumerate(counterparties)
    ]
    actual_df = counterparty_alias_groups(table(spark, "movements", movements))
    assert collect_sorted_rows(actual_df) == brute_force_alias_groups(movements)


def brute_force_unusual_movements(movements: list[dict]) -> list[tuple]:
    groups = defaultdict(dict)
    for row in movements:
        groups[row["product_id"], row["currency"]][row["movement_id"]] = Fraction(
            row["amount"]
        )
    flagged = []
    for key, amounts in groups.items():
        for iteration in count(1):
            mean = sum(amounts.values()) / len(amounts)
            variance = sum((amount - mean) ** 2 for amount in amounts.values()) / len(
                amounts
            )
            squared_threshold = Fraction("4.5") ** 2 * variance
            outlier_ids = [
                movement_id
                for movement_id, amount in amounts.items()
                if (amount - mean) ** 2 > squared_threshold
            ]
            if not outlier_ids:
                break
            flagged += [
                (movement_id, *key, amounts.pop(movement_id), iteration)
                for movement_id in outlier_ids
            ]
    return sort_rows(flagged)


@pytest.mark.parametrize("tail_cells", [2, outliers.MAX_TAIL_CELLS])
def test_outliers_match_brute_force(spark, sample, monkeypatch, tail_cells):
    rng = random.Random(4)
    groups = {
        # Four of the 85 amounts have a z-score of exactly 4.5; one more inlier pushes them over the threshold.
        (101, "PEN"): ["0.10"] * 81 + ["0.30"] * 4,
        (102, "PEN"): ["0.10"] * 82 + ["0.30"] * 4,
        (103, None): ["7"] * 40,
        (103, ""): ["7"] * 40
        + ["9999999999999.99", "-9999999999999.99", "5000", "-60", "7.01"]
        + ["7"] * 40,
        (None, None): [
            f"{rng.lognormvariate(8, 1.2) * rng.choice([1, 1, -1]):.2f}"
            for _ in range(400)
        ],
        (104, "USD"): ["9999999999999.98"] * 60 + ["9999999999999.99", "9999999999000"],
        (105, "USD"): ["1"],
    }
    ids = count()
    movements = sample + [
        make_movement(
            next(ids), amount=amount, product_id=product_id, currency=currency
        )
        for (product_id, currency), amounts in groups.items()
        for amount in amounts
    ]
    monkeypatch.setattr(outliers, "MAX_TAIL_CELLS", tail_cells)
    with mock.patch.object(outliers, "_cells", wraps=outliers._cells) as cells_spy:
        assert collect_sorted_rows(
            outliers.unusual_amounts(table(spark, "movements", movements))
        ) == brute_force_unusual_movements(movements)
    assert (cells_spy.call_count > 1) == (tail_cells == 2)


def brute_force_regimes(net_flows: list[int]) -> list[tuple[int, int]]:
    def compute_squared_error(boundaries: list[int]) -> Fraction:
        segments = [net_flows[start:end] for start, end in pairwise(sorted(boundaries))]
        return sum(
            sum(net * net for net in segment)
            - Fraction(sum(segment) ** 2, len(segment))
            for segment in segments
        )

    boundaries = [0, len(net_flows)]
    for _ in range(5):
        candidates = [
            split
            for split in range(len(net_flows))
            if all(abs(split - boundary) >= 20 for boundary in boundaries)
        ]
        best_split = min(
            candidates,
            key=lambda split: compute_squared_error([*boundaries, split]),
            default=None,
        )
        if best_split is None or compute_squared_error(
            [*boundaries, best_split]
        ) >= compute_squared_error(boundaries):
            break
        boundaries.append(best_split)
    return list(pairwise(sorted(boundaries)))


def test_liquidity_regimes_match_brute_force(spark):
    rng = random.Random(6)
    net_cents_by_currency = {
        "noisy": [
            rng.randint(-500, 500) + 300 * (index // 45 % 2) for index in range(300)
        ],
        "flat": [10] * 90,
        "tied": [0] * 15 + [10] * 20 + [0] * 15,
        "short": [0] * 20 + [100] * 19,
        "huge": [10**15 - 1] * 20 + [10**15 - 2] * 21,
        "": [5],
    }
    dates = [
        day("2023-01-01") + datetime.timedelta(days=2 * index) for index in range(300)
    ]
    movements = [make_movement(0, currency=None)] + [
        make_movement(
            0,
            date,
            Decimal(abs(net)) / 100,
            currency=currency,
            direction="ingreso" if net > 0 else None,
        )
        for currency, net_flows in net_cents_by_currency.items()
        for date, net in zip(dates, net_flows)
    ]
    expected = [
        (
            currency,
            dates[start],
            dates[end - 1],
            end - start,
            Decimal(sum(net_flows[start:end])) / 100,
        )
        for currency, net_flows in net_cents_by_currency.items()
        for start, end in brute_force_regimes(net_flows)
    ]
    assert collect_sorted_rows(
        detect_liquidity_regimes(table(spark, "movements", movements))
    ) == sort_rows(expected)


def test_sum_of_squares_is_exact_for_large_count_of_max_amounts(spark):
    max_cents, n = 10**15 - 1, 2 * 10**8
    amounts = make_df(
        spark,
        product_id=[1] * 2,
        currency=["PEN"] * 2,
        step=[0] * 2,
        cents=[max_cents, 1],
        count=[n, 1],
    )
    cells = outliers._cells(amounts).toArrow()
    sum_of_squares = sum(
        int(cell["upper"]) * outliers.SQUARE_SPLIT + int(cell["lower"])
        for cell in cells.to_pylist()
    )
    assert sum_of_squares == n * max_cents**2 + 1
    last_row = outliers._make_sigma_clipper(Fraction(9, 2))(cells).to_pylist()[-1]
    assert (last_row["state"], last_row["low"], last_row["high"]) == (
        "settled",
        max_cents,
        max_cents,
    )
