"""Fit a linear trend to each product's running balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, regr_intercept, regr_slope

from cashtide.operators.liquidity import cumulative_window, with_balance
from cashtide.operators.products import SERIES_KEYS, product_totals


def fit_liquidity_trend(
    movements: DataFrame, products: DataFrame | None = None, horizon_days: int = 30
) -> DataFrame:
    """Return the least-squares slope of each product's balance per currency, and its projected balance.

    The projection is for ``horizon_days`` after the series' last date. Each active date is one data point, and series
    with fewer than two are dropped.
    """
    valid_movements = movements.filter("currency IS NOT NULL")
    balances = with_balance(
        product_totals(
            valid_movements, products, ["currency", "value_date"], ["net_flow"]
        ),
        SERIES_KEYS,
    )
    days_since_start = datediff(
        "value_date", F.min("value_date").over(cumulative_window(SERIES_KEYS))
    )
    points = balances.withColumns(
        {"x": days_since_start, "y": col("balance").cast("double")}
    )
    slope = regr_slope("y", "x")
    projected = regr_intercept("y", "x") + slope * (F.max("x") + horizon_days)
    return (
        points.groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_days"),
            slope.alias("slope_per_day"),
            projected.alias("projected_balance"),
        )
        .filter("n_days >= 2")
    )
