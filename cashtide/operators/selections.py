"""Evaluate all saved dashboard selections together.

A selection filters on ``currencies``, ``product_names`` and an inclusive ``start_date`` to ``end_date`` range.
A null or empty list, or a null date, applies no filter; null values never match a list entry. Metrics are computed
from totals per day, currency and product; only movement listings need to filter individual movements.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct

from cashtide.conventions import CURRENCIES
from cashtide.operators.flows import ACTIVITY_MEASURES, aggregate_flows
from cashtide.operators.liquidity import cumulative_window, with_balance
from cashtide.scaling.joins import join_lookup
from cashtide.schemas import TABLES

_LIST_FILTER_COLUMNS = {"currency": "currencies", "product_name": "product_names"}
_START_DATE_PREDICATE = "start_date IS NULL OR value_date >= start_date"
_END_DATE_PREDICATE = "end_date IS NULL OR value_date <= end_date"


def create_selection(
    spark: SparkSession,
    currencies: Sequence[str] | None = None,
    product_names: Sequence[str] | None = None,
    start_date: datetime.date | None = None,
    end_date: datetime.date | None = None,
) -> DataFrame:
    """Create a single-row selections DataFrame from the given filters, with ``filter_id`` 0."""
    values = [
        0,
        list(currencies or ()),
        list(product_names or ()),
        start_date,
        end_date,
    ]
    selection = struct(*map(lit, values)).cast(
        TABLES["dashboard_filters"].simpleString()
    )
    return (
        spark.range(1, numPartitions=1)
        .select(selection.alias("selection"))
        .select("selection.*")
    )


def match_selections(
    daily: DataFrame, selections: DataFrame, *, with_history: bool = False
) -> DataFrame:
    """Return each row of ``daily`` once per matching selection; ``with_history`` ignores the start date.

    To allow an equi-join, each selection is exploded into its filter values, with null as a wildcard, and each
    row is exploded into its own value and null.
    """
    for column, list_column in _LIST_FILTER_COLUMNS.items():
        selections = selections.withColumn(
            f"_{column}", explode(_normalize_filter_values(list_column))
        ).drop(list_column)
        daily = daily.withColumn(
            f"_{column}", expr(f"explode(array_distinct(array({column}, NULL)))")
        )
    join_keys = [f"_{column}" for column in _LIST_FILTER_COLUMNS]
    keyed_selections, keyed_daily = (
        df.withColumn("_choice", struct(*join_keys)).drop(*join_keys)
        for df in (selections, daily)
    )
    matched = (
        join_lookup(keyed_daily, keyed_selections, ["_choice"])
        .drop("_choice")
        .filter(_END_DATE_PREDICATE)
    )
    return matched if with_history else matched.filter(_START_DATE_PREDICATE)


def with_canonical_filter_id(selections: DataFrame) -> DataFrame:
    """Add ``first_twin``, the lowest ``filter_id`` among selections with the same normalised filters."""
    filter_window = Window.partitionBy(
        *map(_normalize_filter_values, _LIST_FILTER_COLUMNS.values()),
        "start_date",
        "end_date",
    )
    return selections.withColumn("first_twin", F.min("filter_id").over(filter_window))


def filtered_cards(daily: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's KPI cards: flows and count per ledger currency, or zeros if no rows match."""
    keys = ["filter_id", "currency"]
    matched = match_selections(
        daily.filter(col("currency").isin(*CURRENCIES)), selections
    )
    cards = selections.select(
        "filter_id", explode(lit(list(CURRENCIES))).alias("currency")
    )
    zero_rows = cards.withColumns(dict.fromkeys(ACTIVITY_MEASURES, lit(0)))
    return aggregate_flows(
        matched.select(*keys, *ACTIVITY_MEASURES).unionByName(zero_rows),
        keys,
        ACTIVITY_MEASURES,
    )


def filtered_liquidity_position(daily: DataFrame, selections: DataFrame) -> DataFrame:
    """Return running balances per selection: ``view_balance`` from its start date, ``balance`` over all history."""
    series_keys = ["filter_id", "currency"]
    matched = match_selections(daily, selections, with_history=True)
    history = with_balance(
        aggregate_flows(
            matched, [*series_keys, "start_date", "value_date"], ["net_flow"]
        ),
        series_keys,
    )
    view_balance = (
        F.sum("net_flow").over(cumulative_window(series_keys)).alias("view_balance")
    )
    return history.filter(_START_DATE_PREDICATE).select(
        *series_keys, "value_date", "net_flow", view_balance, "balance"
    )


def _normalize_filter_values(listed: str) -> Column:
    return expr(
        f"IF(array_size({listed}) > 0, sort_array(array_distinct(array_compact({listed}))), array(NULL))"
    )
