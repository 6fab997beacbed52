"""Compare sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cashtide.operators import sketches
from cashtide.plans import estimates
from cashtide.plans.dashboard import SELECTED_MOVEMENTS_SQL
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    database,
    sort_rows,
    make_movement,
    collect_sorted_rows,
    table,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_active_counterparties_within_tolerance(spark, folder):
    exact = database(folder).sql("""
        WITH dated AS (SELECT strftime(value_date, '%Y-%m') AS month, * FROM movements),
        firsts AS (
            SELECT currency, min(month) AS month FROM dated WHERE counterparty IS NOT NULL GROUP BY 1, counterparty)
        SELECT month, currency, count(*), count(DISTINCT counterparty),
               (SELECT count(*) FROM firsts f WHERE f.currency IS NOT DISTINCT FROM d.currency AND f.month <= d.month)
        FROM dated d GROUP BY month, currency""")
    expected = [
        (*key, approx_count(n_active), approx_count(n_cumulative))
        for *key, n_active, n_cumulative in sort_rows(exact.fetchall())
    ]
    assert (
        collect_sorted_rows(estimates.approx_active_counterparties(spark, folder))
        == expected
    )


def test_counterparty_count_excludes_null_but_includes_empty_string(spark):
    movements = table(
        spark,
        "movements",
        [
            make_movement(1, counterparty=None),
            make_movement(2, "2024-02-01", counterparty=""),
        ],
    )
    expected = [("2024-01", "PEN", 1, 0, 0), ("2024-02", "PEN", 1, 1, 1)]
    assert (
        collect_sorted_rows(sketches.approx_active_counterparties(movements))
        == expected
    )


def test_approx_filtered_counterparties_within_tolerance(spark, folder):
    exact = database(folder).sql(
        f"""
        SELECT filter_id, count(movement_id), count(DISTINCT counterparty)
        FROM dashboard_filters LEFT JOIN ({SELECTED_MOVEMENTS_SQL}) USING (filter_id) GROUP BY 1"""
    )
    expected = [
        (*key, approx_count(n_distinct))
        for *key, n_distinct in sort_rows(exact.fetchall())
    ]
    actual = collect_sorted_rows(
        estimates.approx_filtered_counterparties(spark, folder)
    )
    assert actual == expected
    identical_filter_groups = database(folder).sql(
        """
        SELECT list(filter_id) FROM dashboard_filters GROUP BY currencies, product_names, start_date, end_date"""
    )
    for (filter_ids,) in identical_filter_groups.fetchall():
        assert len({row[1:] for row in actual if row[0] in filter_ids}) == 1


def test_approx_ticket_quantiles_within_rank_error(spark, folder):
    exact = database(folder).sql("""
        SELECT product_name, currency, list(amount ORDER BY amount) FROM movements JOIN products USING (product_id)
        GROUP BY ALL""")
    amounts_by_group = {
        (name, currency): amounts for name, currency, amounts in exact.fetchall()
    }
    actual = collect_sorted_rows(estimates.approx_ticket_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sort_rows(amounts_by_group)
    for name, currency, n, *quantiles in actual:
        amounts = amounts_by_group[name, currency]
        assert n == len(amounts)
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in amounts
            assert bisect_left(amounts, value) <= (q + 0.002) * n + 1
            assert bisect_right(amounts, value) >= (q - 0.002) * n - 1


def test_approx_frequent_counterparties_within_tolerance(spark, folder):
    counts = dict(
        database(folder)
        .sql("SELECT counterparty, count(*) FROM movements GROUP BY 1")
        .fetchall()
    )
    del counts[None]
    total = sum(counts.values())
    actual = collect_sorted_rows(
        estimates.approx_frequent_counterparties(spark, folder)
    )
    assert {name for name, _, _ in actual} >= {
        name for name, count in counts.items() if count >= 0.01 * total
    }
    for name, estimate, reported_total in actual:
        assert counts[name] >= 0.005 * total
        assert abs(estimate - counts[name]) <= 0.005 * total
        assert reported_total == total


def test_finds_frequent_counterparties_when_cardinality_exceeds_sketch_capacity(spark):
    counterparty_expr = "CASE WHEN id % 100 = 0 THEN 'just enough' WHEN id % 250 = 1 THEN 'too rare' ELSE string(id) END"
    movements = spark.range(400_000, numPartitions=7).selectExpr(
        f"{counterparty_expr} AS counterparty"
    )
    actual = collect_sorted_rows(sketches.approx_frequent_counterparties(movements))
    assert actual == [("just enough", pytest.approx(4000, abs=2000), 400_000)]
