"""Running balances.

Balances start at zero and never reset. Movements are aggregated by day before any window is applied, so a window
partition holds at most one row per calendar day, regardless of the number of movements in the series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, struct, unix_date

from cashtide.functions.money import signed_amount
from cashtide.operators.flows import (
    ACTIVITY_MEASURES,
    DAILY_KEYS,
    FLOW_MEASURES,
    by_month,
    aggregate_flows,
    sort_by_date_and_currency,
    format_months,
)
from cashtide.scaling.ordering import with_running_totals
from cashtide.scaling.scratch import checkpoint_frame
from cashtide.schemas import TOTAL


def cumulative_window(
    series_keys: Sequence[str] = ("currency",), time: str = "value_date"
) -> WindowSpec:
    """Return a window over all rows of a series up to and including the current row."""
    return (
        Window.partitionBy(*series_keys)
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_balance(
    totals: DataFrame,
    series_keys: Sequence[str] = ("currency",),
    time: str = "value_date",
) -> DataFrame:
    """Add ``balance``, the running sum of ``net_flow``, to totals with one row per series and day or month."""
    return totals.withColumn(
        "balance", F.sum("net_flow").over(cumulative_window(series_keys, time))
    )


def daily_totals_by_currency(
    flows: DataFrame, measures: Sequence[str] = ("net_flow",)
) -> DataFrame:
    """Aggregate flows by currency and active date, excluding null currencies."""
    return aggregate_flows(
        flows.filter("currency IS NOT NULL"), ["currency", "value_date"], measures
    )


def liquidity_position(flows: DataFrame) -> DataFrame:
    """Return the net flow and running balance per currency on each of its active dates."""
    return sort_by_date_and_currency(
        with_balance(aggregate_flows(flows, DAILY_KEYS, ["net_flow"]))
    )


def daily_report(flows: DataFrame) -> DataFrame:
    """Return inflow, outflow, net flow, movement count and running balance per date and currency."""
    return sort_by_date_and_currency(
        with_balance(aggregate_flows(flows, DAILY_KEYS, ACTIVITY_MEASURES))
    )


def liquidity_series(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each non-null currency's balance on every active date per ``by`` group, so the series can be stacked."""
    daily = checkpoint_frame(aggregate_flows(flows, [*by, *DAILY_KEYS], ["net_flow"]))
    daily_with_currency = daily.filter("currency IS NOT NULL")
    # The size of the date array is bounded by the calendar, regardless of ledger size.
    active_dates = daily.groupBy(*by).agg(collect_set("value_date").alias("dates"))
    series = daily_with_currency.select(*by, "currency").distinct()
    zero_rows = (
        series.join(active_dates, list(by))
        if by
        else series.withColumn("dates", active_dates.scalar())
    )
    zero_rows = zero_rows.selectExpr(
        *by, "explode(dates) AS value_date", "currency", "0 AS net_flow"
    )
    filled = aggregate_flows(
        daily_with_currency.unionByName(zero_rows), [*by, *DAILY_KEYS], ["net_flow"]
    )
    return with_balance(filled, [*by, "currency"]).orderBy(*by, *DAILY_KEYS)


def movement_running_balance(movements: DataFrame) -> DataFrame:
    """Return the running balance per currency after each movement, accumulated in date and id order."""
    signed_movements = movements.select(
        "movement_id", "value_date", "currency", signed_amount().alias("signed_amount")
    )
    measures = {"balance": col("signed_amount")}
    balances = with_running_totals(
        signed_movements, ["value_date", "movement_id"], measures, series=["currency"]
    )
    return balances.withColumn("balance", col("balance").cast(TOTAL))


def fill_missing_months(
    monthly: DataFrame, series_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Zero-fill missing months in each series, from its first month to the latest month across all series."""
    monthly = checkpoint_frame(monthly)
    month_ranges = monthly.groupBy(*series_keys).agg(
        F.min("month").alias("first_month")
    )
    month_ranges = month_ranges.withColumn(
        "last_month", monthly.agg(F.max("month")).scalar()
    )
    month_offsets = "explode(sequence(0, CAST(months_between(last_month, first_month) AS INT))) AS step"
    zero_rows = month_ranges.selectExpr("*", month_offsets).selectExpr(
        *series_keys,
        "add_months(first_month, step) AS month",
        *[f"0 AS {name}" for name in measures],
    )
    return aggregate_flows(
        monthly.unionByName(zero_rows), [*series_keys, "month"], measures
    )


def monthly_rollforward(movements: DataFrame) -> DataFrame:
    """Return the opening balance, flows and closing balance per currency and month."""
    measures = ["inflow", "outflow", "other_amount"]
    monthly = fill_missing_months(
        aggregate_flows(movements, ["currency", by_month()], measures),
        ["currency"],
        measures,
    )
    balances = with_balance(
        monthly.selectExpr("*", "inflow - outflow - other_amount AS net_flow"),
        time="month",
    )
    return format_months(balances).selectExpr(
        "currency",
        "month",
        "balance - net_flow AS opening_balance",
        *measures,
        "balance AS closing_balance",
    )


def rolling_flow(flows: DataFrame, days: int = 30) -> DataFrame:
    """Return flows and active and negative day counts over the ``days`` calendar days ending on each active date."""
    rolling_window = (
        Window.partitionBy("currency")
        .orderBy(unix_date("value_date"))
        .rangeBetween(1 - days, 0)
    )
    aggregates: dict[str, Column] = {name: F.sum(name) for name in FLOW_MEASURES}
    aggregates |= {
        "active_days": count("*"),
        "negative_days": count_if(col("net_flow") < 0),
    }
    return daily_totals_by_currency(flows, FLOW_MEASURES).select(
        "currency",
        "value_date",
        *[expr.over(rolling_window).alias(name) for name, expr in aggregates.items()],
    )


def liquidity_drawdown(flows: DataFrame) -> DataFrame:
    """Return each day's drawdown from the running peak balance. The opening zero counts as a peak with a null date."""
    running_peak = F.max(struct("balance", "value_date")).over(cumulative_window())
    peaks = with_balance(daily_totals_by_currency(flows)).withColumn(
        "highest", running_peak
    )
    return peaks.selectExpr(
        "currency",
        "value_date",
        "balance",
        "greatest(highest.balance, 0) AS peak_balance",
        "IF(highest.balance >= 0, highest.value_date, NULL) AS peak_date",
        "greatest(highest.balance, 0) - balance AS drawdown",
    )
