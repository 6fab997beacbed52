"""Volumes, rankings and positions per counterparty.

Names are matched exactly. Volume is gross: it sums amounts across all directions and, unless a report is per
currency, across all currencies without conversion. Ranking ties are broken by name in ascending code point order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    datediff,
    desc,
    isnull,
    lag,
    lit,
    negate,
    row_number,
)

from cashtide.conventions import INFLOW
from cashtide.functions.money import Rounding, mean_amount
from cashtide.operators.flows import by_month, aggregate_flows, format_months
from cashtide.operators.liquidity import with_balance
from cashtide.scaling.joins import broadcast_if_small, join_lookup
from cashtide.scaling.ordering import with_running_totals
from cashtide.scaling.scratch import checkpoint_frame, staged

MONTH_CURRENCY_KEYS = ("month", "currency")


def counterparty_volume(
    movements: DataFrame, keep_null: bool = True, rounding: Rounding = "half_up"
) -> DataFrame:
    """Compute movement count, volume and mean amount per counterparty; ``keep_null`` includes the null group."""
    filtered = movements if keep_null else movements.filter("counterparty IS NOT NULL")
    totals = aggregate_flows(
        filtered, ["counterparty"], ["n_movements", "volume", "n_rows"]
    )
    return totals.withColumn(
        "avg_amount", mean_amount("volume", "n_rows", rounding)
    ).drop("n_rows")


def top_counterparties(movements: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` counterparties by volume, including null. Means round half away from zero."""
    return _top_n_by_volume(counterparty_volume(movements), n)


def counterparty_report(movements: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` non-null counterparties by volume for the daily report. Means round half to even."""
    return _top_n_by_volume(
        counterparty_volume(movements, keep_null=False, rounding="half_even"), n
    )


def counterparty_volume_ranking(movements: DataFrame) -> DataFrame:
    """Rank all counterparties by volume and add the cumulative volume in rank order."""
    order_by = [negate("volume"), isnull("counterparty"), "counterparty"]
    totals = {"volume_rank": lit(1), "cumulative_volume": col("volume")}
    return with_running_totals(staged(counterparty_volume(movements)), order_by, totals)


def top_n_per_group(volumes: DataFrame, keys: tuple[str, ...], n: int) -> DataFrame:
    """Return the top ``n`` volumes per ``keys``, with ``volume_rank``. Each task shuffles only its local top ``n``."""
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("volume"), "counterparty")
    )
    return volumes.withColumn("volume_rank", rank).filter(col("volume_rank") <= n)


def monthly_top_counterparties(movements: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` counterparties per month and currency, with their rank in the previous month.

    The previous rank may be outside the top ``n``. It is computed by counting the counterparties ranked at least
    as high, which avoids sorting a whole month in a single task.
    """
    volumes = staged(_monthly_volumes(movements))
    join_keys = [*MONTH_CURRENCY_KEYS, "counterparty"]
    top_n = checkpoint_frame(top_n_per_group(volumes, MONTH_CURRENCY_KEYS, n))
    previous_keys = top_n.selectExpr(
        "add_months(month, -1) AS month", "currency", "counterparty"
    )
    previous_volumes = volumes.join(
        broadcast_if_small(previous_keys), join_keys, "left_semi"
    )
    previous_volumes = previous_volumes.selectExpr(
        *MONTH_CURRENCY_KEYS, "counterparty AS leader", "volume AS leader_volume"
    )
    previous_ranks = (
        join_lookup(volumes, previous_volumes, MONTH_CURRENCY_KEYS)
        .filter(
            "volume > leader_volume OR (volume = leader_volume AND counterparty <= leader)"
        )
        .groupBy(
            add_months("month", 1).alias("month"),
            "currency",
            col("leader").alias("counterparty"),
        )
        .agg(count("*").alias("previous_rank"))
    )
    return format_months(top_n.join(previous_ranks, join_keys, "left")).selectExpr(
        *MONTH_CURRENCY_KEYS,
        "CAST(volume_rank AS BIGINT) AS volume_rank",
        "counterparty",
        "volume",
        "previous_rank",
    )


def counterparty_concentration(movements: DataFrame) -> DataFrame:
    """Compute inflow concentration per month and currency: top-five share and Herfindahl-Hirschman index (0 to 1)."""
    inflows = staged(
        _monthly_volumes(movements.filter(col("direction") == INFLOW)).filter(
            "volume > 0"
        )
    )
    totals = inflows.groupBy(*MONTH_CURRENCY_KEYS).agg(
        count("*").alias("n_counterparties"),
        F.sum("volume").alias("inflow"),
        F.sum(F.pow("volume", 2)).alias("squares"),
    )
    top_five = (
        top_n_per_group(inflows, MONTH_CURRENCY_KEYS, 5)
        .groupBy(*MONTH_CURRENCY_KEYS)
        .agg(F.sum("volume").alias("top_five"))
    )
    return format_months(totals.join(top_five, list(MONTH_CURRENCY_KEYS))).selectExpr(
        *MONTH_CURRENCY_KEYS,
        "n_counterparties",
        "inflow",
        "double(top_five) / double(inflow) AS top_five_share",
        "least(squares / pow(inflow, 2), 1) AS concentration_index",
    )


def counterparty_position(movements: DataFrame) -> DataFrame:
    """Compute net flow, running balance and days since last activity per non-null counterparty, currency and date."""
    partition_keys = ["counterparty", "currency"]
    daily = aggregate_flows(
        movements.filter("counterparty IS NOT NULL"),
        [*partition_keys, "value_date"],
        ["net_flow"],
    )
    previous_date = lag("value_date").over(
        Window.partitionBy(*partition_keys).orderBy("value_date")
    )
    return with_balance(daily, partition_keys).withColumn(
        "days_since_previous", datediff("value_date", previous_date)
    )


def _monthly_volumes(movements: DataFrame) -> DataFrame:
    filtered = movements.filter("counterparty IS NOT NULL AND currency IS NOT NULL")
    return aggregate_flows(
        filtered, [by_month(), "currency", "counterparty"], ["volume"]
    )


def _top_n_by_volume(volumes: DataFrame, n: int) -> DataFrame:
    return volumes.orderBy(desc("volume"), asc_nulls_last("counterparty")).limit(n)
