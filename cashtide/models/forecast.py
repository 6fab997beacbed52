"""Forecast daily inflow and outflow per currency from calendar seasonality.

A forecast is ``level x weekday factor x month-phase factor``, per currency and direction. The factors are shrunk
towards 1, more strongly for noisier series. The level is the exponentially weighted, seasonally adjusted mean.
Everything is computed on one row per series and business day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    isnotnull,
    lit,
    try_divide,
    var_pop,
    weekday,
    when,
)

from cashtide.conventions import CURRENCIES
from cashtide.functions.calendar import month_phase
from cashtide.models.holdout import build_daily_history
from cashtide.operators.coverage import explode_business_days

SIDES = ["inflow", "outflow"]
SERIES_KEYS = ["currency", "side"]
LEVEL_HALF_LIFE_DAYS = 150
# Prior standard deviation of a seasonal factor around 1.
FACTOR_SPREAD = 0.3
# Cap daily values at this multiple of the series' 95th percentile, so one erroneous entry cannot dominate the level.
SLIP_MULTIPLE = 3


def forecast_daily_flow(
    flows: DataFrame, holdout_days: int = 90, horizon_days: int = 120
) -> DataFrame:
    """Forecast the business days in the ``horizon_days`` after a cutoff ``holdout_days`` before the ledger's end.

    Trains only on movements up to the cutoff. Returns ``forecast_inflow`` and ``forecast_outflow``, the actual
    ``inflow`` and ``outflow`` (null after the ledger's end), and each series' unweighted mean as
    ``baseline_inflow`` and ``baseline_outflow``.
    """
    window = _series_window()
    capped_expr = f"CASE WHEN known > 0 THEN least(known, {SLIP_MULTIPLE} * busy_day) WHEN known <= 0 THEN 0 END"
    days = (
        _build_daily_series(flows, holdout_days, horizon_days)
        .withColumn("known", expr("IF(value_date <= cutoff, double(actual), NULL)"))
        .withColumn("baseline", avg("known").over(window))
        .withColumn(
            "busy_day",
            expr("percentile(IF(known > 0, known, NULL), 0.95)").over(window),
        )
        .withColumn("known", expr(capped_expr))
        .withColumn("relative", try_divide("known", avg("known").over(window)))
        .withColumn("season", _seasonal_factor(weekday("value_date"), lit(1.0)))
        .withColumn(
            "season",
            col("season") * _seasonal_factor(month_phase("value_date"), col("season")),
        )
    )
    decay = expr(
        f"IF(known IS NULL, 0, pow(0.5, datediff(cutoff, value_date) / {LEVEL_HALF_LIFE_DAYS}))"
    )
    level = try_divide(
        F.sum(decay * col("known")).over(window),
        F.sum(decay * col("season")).over(window),
    )
    forecasts = days.withColumn("forecast", level * col("season")).filter(
        "value_date > cutoff AND baseline IS NOT NULL"
    )
    prefixes = {"forecast": "forecast_", "actual": "", "baseline": "baseline_"}
    return forecasts.groupBy("currency", "value_date").agg(
        *[
            expr(f"max({column}) FILTER (WHERE side = '{side}') AS {prefix}{side}")
            for column, prefix in prefixes.items()
            for side in SIDES
        ]
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of the baseline, pooled over all holdout values."""

    def build_rmse_expr(prefix: str) -> str:
        squared_errors = " + ".join(
            f"pow({prefix}_{side} - {side}, 2)" for side in SIDES
        )
        return f"sqrt(avg({squared_errors}) / {len(SIDES)}) AS {prefix}_rmse"

    return forecast.selectExpr(build_rmse_expr("forecast"), build_rmse_expr("baseline"))


def _build_daily_series(
    flows: DataFrame, holdout_days: int, horizon_days: int
) -> DataFrame:
    """Return ``actual`` per currency, side and business day from the ledger's start to the horizon.

    Days without movements are zero-filled up to the ledger's end.
    """
    history = build_daily_history(flows, SIDES, holdout_days)
    date_ranges = history.selectExpr(
        "min(value_date) AS first_date",
        "max(value_date) AS last_date",
        "max(cutoff) AS cutoff",
    )
    date_ranges = date_ranges.withColumns(
        {
            "horizon": date_add("cutoff", horizon_days),
            "currency": explode(lit(list(CURRENCIES))),
        }
    )
    calendar = explode_business_days(date_ranges, "first_date", "horizon")
    days = calendar.join(history.drop("cutoff"), ["currency", "value_date"], "left")
    zero_filled_cols = {
        side: expr(f"IF(value_date <= last_date, coalesce({side}, 0), NULL)")
        for side in SIDES
    }
    return days.withColumns(zero_filled_cols).unpivot(
        ["currency", "value_date", "cutoff"], SIDES, "side", "actual"
    )


def _seasonal_factor(season_key: Column, expected: Column) -> Column:
    """Return the ratio of observed to ``expected`` training values per ``season_key``, shrunk towards 1."""
    season_window = _series_window(season_key)
    observed_sum = F.sum("relative").over(season_window)
    expected_sum = F.sum(when(isnotnull("relative"), expected)).over(season_window)
    prior_weight = var_pop("relative").over(_series_window()) / FACTOR_SPREAD**2
    return coalesce(
        try_divide(observed_sum + prior_weight, expected_sum + prior_weight), lit(1.0)
    )


def _series_window(*extra_keys: Column) -> WindowSpec:
    """Return an unbounded window partitioned by series and ``extra_keys``, ordered for deterministic float sums."""
    ordered_window = Window.partitionBy(*SERIES_KEYS, *extra_keys).orderBy("value_date")
    return ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
