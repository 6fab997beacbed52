"""Liquidity alerts for days with negative net flow. A negative balance alone does not trigger an alert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit, row_number

from cashtide.conventions import ALERT_CURRENCY, DATABASE_ALERT, NO_ALERTS, REPORT_ALERT
from cashtide.functions.money import liquidity_status
from cashtide.operators.catalog import enrich_with_product
from cashtide.operators.filters import filter_currency
from cashtide.operators.flows import DAILY_KEYS, aggregate_flows
from cashtide.operators.liquidity import (
    daily_totals_by_currency,
    cumulative_window,
    with_balance,
)

SEVERITY_ORDER = ("net_flow", "value_date")


def negative_flow_days(flows: DataFrame, currency: str = ALERT_CURRENCY) -> DataFrame:
    """Return the alert days for a currency with their net flow, most negative first."""
    alerts = aggregate_flows(
        filter_currency(flows, currency), ["value_date"], ["net_flow"]
    ).filter("net_flow < 0")
    return alerts.withColumn(
        "status", liquidity_status(col("net_flow"), DATABASE_ALERT)
    ).orderBy(*SEVERITY_ORDER)


def liquidity_alerts(flows: DataFrame, currency: str = ALERT_CURRENCY) -> DataFrame:
    """Return the alert days, most negative first, with a running balance that also includes non-alert days."""
    status = liquidity_status(col("net_flow"), REPORT_ALERT)
    return (
        _find_alert_days(flows, currency)
        .drop("currency")
        .withColumn("status", status)
        .orderBy(*SEVERITY_ORDER)
    )


def alerts_or_placeholder(alerts: DataFrame) -> DataFrame:
    """Return the alerts, or a placeholder ``status`` row if there are none, so the sheet is never blank."""
    placeholder = (
        alerts.groupBy()
        .count()
        .filter("count = 0")
        .select(lit(NO_ALERTS).alias("status"))
    )
    return alerts.unionByName(placeholder, allowMissingColumns=True).orderBy(
        *SEVERITY_ORDER
    )


def critical_days(
    flows: DataFrame,
    n: int = 31,
    currency: str = ALERT_CURRENCY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``n`` most severe alert days per ``by`` group, with their balance and ``severity_rank``."""
    rank = row_number().over(
        Window.partitionBy(*by, "currency").orderBy(*SEVERITY_ORDER)
    )
    ranked = _find_alert_days(flows, currency, by).withColumn("severity_rank", rank)
    return (
        ranked.filter(col("severity_rank") <= n)
        .drop("currency")
        .orderBy(*by, "severity_rank")
    )


def negative_flow_streaks(flows: DataFrame) -> DataFrame:
    """Find streaks of days with negative net flow per currency. Days without movements don't break a streak."""
    # Gaps and islands: the running count of non-negative days is constant within a streak and unique to it.
    streak_id = count_if(col("net_flow") >= 0).over(cumulative_window())
    negative_days = (
        daily_totals_by_currency(flows)
        .withColumn("streak", streak_id)
        .filter("net_flow < 0")
    )
    return (
        negative_days.groupBy("currency", "streak")
        .agg(
            F.min("value_date").alias("start_date"),
            F.max("value_date").alias("end_date"),
            count("*").alias("n_days"),
            F.sum("net_flow").alias("net_flow"),
            F.min("net_flow").alias("worst_day_flow"),
        )
        .drop("streak")
    )


def alert_day_drivers(
    movements: DataFrame,
    products: DataFrame,
    n: int = 3,
    currency: str = ALERT_CURRENCY,
) -> DataFrame:
    """Return the ``n`` (product, counterparty) pairs with the most negative net flow on each alert day.

    Each task keeps only ``n`` rows per day before the window shuffle, so high-volume days don't cause skew.
    """
    enriched = enrich_with_product(filter_currency(movements, currency), products)
    pair_flows = aggregate_flows(
        enriched, ["value_date", "product_name", "counterparty"], ["net_flow"]
    )
    alert_days = (
        pair_flows.groupBy("value_date")
        .agg(F.sum("net_flow").alias("day_net_flow"))
        .filter("day_net_flow < 0")
    )
    rank_window = Window.partitionBy("value_date").orderBy(
        "net_flow", asc_nulls_last("product_name"), asc_nulls_last("counterparty")
    )
    ranked_drivers = pair_flows.filter("net_flow < 0").withColumn(
        "driver_rank", row_number().over(rank_window)
    )
    return (
        ranked_drivers.filter(col("driver_rank") <= n)
        .join(alert_days, "value_date")
        .select(
            "value_date",
            "driver_rank",
            "product_name",
            "counterparty",
            "net_flow",
            "day_net_flow",
        )
    )


def _find_alert_days(
    flows: DataFrame, currency: str, by: Sequence[str] = ()
) -> DataFrame:
    daily = aggregate_flows(
        filter_currency(flows, currency), [*by, *DAILY_KEYS], ["net_flow"]
    )
    return with_balance(daily, [*by, "currency"]).filter("net_flow < 0")
