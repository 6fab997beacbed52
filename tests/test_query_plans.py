"""Test the physical plan properties that determine how queries scale."""

import re

import pytest

from cashtide.plans.registry import named_queries
from tests.support import get_query_plan

QUERIES = named_queries()


@pytest.fixture
def final_plan(spark, data_dir):
    def get_final_plan(name: str) -> str:
        result = QUERIES[name](spark, str(data_dir / "sf0.001"))
        result.collect()
        return get_query_plan(result).split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "liquidity_series",
        "filtered_cards",
        "filtered_liquidity_position",
        "monthly_rollforward",
        "monthly_top_counterparties",
        "business_day_coverage",
        "report_by_product",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(final_plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", final_plan(name))


@pytest.mark.parametrize(
    "name", ["report_daily_flow", "alert_day_drivers", "counterparty_concentration"]
)
def test_window_group_limit_is_applied_before_shuffle(final_plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(final_plan):
    plan = final_plan("negative_flow_days")
    assert "EqualTo(currency,PEN)" in plan
    assert (
        "ReadSchema: struct<value_date:date,direction:string,amount:decimal(15,2),currency:string>"
        in plan
    )


def test_running_balance_window_runs_after_daily_aggregation(final_plan):
    plan = final_plan("liquidity_position")
    assert plan.index("Window") < plan.index("partial_sum")


def test_product_lookup_is_joined_after_aggregation(final_plan):
    plan = final_plan("weekly_product_flow")
    assert plan.index("BroadcastHashJoin") < plan.rindex("partial_sum")


@pytest.mark.parametrize(
    "name",
    [
        "report_liquidity_alerts",
        "executive_summary",
        "cleaning_audit",
        "currency_totals",
    ],
)
def test_input_is_scanned_once(final_plan, name):
    assert final_plan(name).count("FileScan") == 1
