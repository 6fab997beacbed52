"""Predict the probability that a day ends in a liquidity alert, before its movements are known."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
)

from cashtide.conventions import ALERT_CURRENCY
from cashtide.functions.calendar import month_phase
from cashtide.models.holdout import build_daily_history
from cashtide.operators.filters import filter_currency
from cashtide.scaling.scratch import checkpoint_frame

RECENT_DAYS = 60
# Pseudo-count of days that smooths the recent negative-day rate towards 0.5.
RECENT_PRIOR_DAYS = 10
# L2 penalty in units of training days, so regularization weakens as history grows.
PENALTY_DAYS = 15


def negative_day_risk(
    flows: DataFrame, holdout_days: int = 180, currency: str = ALERT_CURRENCY
) -> DataFrame:
    """Return ``probability`` and ``is_negative`` for the currency's active dates in the last ``holdout_days``.

    Trains a logistic regression on the earlier days, using the weekday, the month phase and the negative-day rate
    over the preceding active days as features. ``baseline`` is the negative-day rate of the training set.
    """
    days = filter_currency(
        build_daily_history(flows, ["net_flow"], holdout_days), currency
    ).selectExpr(
        "currency",
        "value_date",
        "value_date > cutoff AS held_out",
        "double(net_flow < 0) AS label",
    )
    days = checkpoint_frame(days.withColumn("features", _build_feature_vector()))
    training = days.filter("NOT held_out")
    n_days, baseline = training.agg(count("*"), avg("label")).first()

    holdout = days.filter(col("held_out") & lit(n_days > 0))
    probability = base_rate = lit(baseline).cast("double")
    if n_days and 0 < baseline < 1:
        model = LogisticRegression(regParam=PENALTY_DAYS / n_days, tol=1e-4).fit(
            training
        )
        holdout = model.transform(holdout)
        probability = vector_to_array("probability")[1]
    return holdout.select(
        "value_date",
        probability.alias("probability"),
        expr("label = 1 AS is_negative"),
        base_rate.alias("baseline"),
    )


def evaluate_risk_model(risk: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of the baseline on the holdout set."""
    return risk.selectExpr(
        "avg(pow(probability - int(is_negative), 2)) AS model_mse",
        "avg(pow(baseline - int(is_negative), 2)) AS baseline_mse",
    )


def _build_feature_vector() -> Column:
    lookback_window = (
        Window.partitionBy("currency")
        .orderBy("value_date")
        .rowsBetween(-RECENT_DAYS, -1)
    )
    smoothed_negatives = (
        coalesce(F.sum("label").over(lookback_window), lit(0)) + RECENT_PRIOR_DAYS / 2
    )
    negative_rate = smoothed_negatives / (
        count("*").over(lookback_window) + RECENT_PRIOR_DAYS
    )
    weekday = F.weekday("value_date")
    phase = month_phase("value_date")
    flags = array(
        *[weekday == day for day in range(5)],
        weekday >= 5,
        phase == "opening",
        phase == "closing"
    )
    return array_to_vector(array_append(flags.cast("array<double>"), negative_rate))
