"""Sketches and statistical models over the stored ledger. Models log their error on the held-out data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.dashboard import publish_counterparty_sketches
from cashtide.models import (
    anomalies,
    day_risk,
    forecast,
    outliers,
    product_inference,
    regimes,
    segments,
    trend,
)
from cashtide.operators import sketches
from cashtide.plans import sql
from cashtide.scaling.scratch import checkpoint_frame, create_scratch_folder, staged
from cashtide.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def approx_active_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counterparty counts."""
    return sketches.approx_active_counterparties(read_table(spark, folder, "movements"))


def approx_filtered_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct counterparty count for each saved selection from stored daily sketches."""
    ledger_tables = read_tables(spark, folder, "movements", "products")
    sketches_df = publish_counterparty_sketches(
        *ledger_tables, create_scratch_folder(spark, "sketches")
    ).read("counterparty_sketches")
    return sketches.approx_filtered_counterparties(
        sketches_df, read_table(spark, folder, "dashboard_filters")
    )


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of ticket size per product and currency, as outliers skew the mean."""
    return sketches.approx_ticket_quantiles(
        *read_tables(spark, folder, "movements", "products")
    )


def approx_frequent_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Return counterparties that account for at least 1% of movements, with estimated counts."""
    return sketches.approx_frequent_counterparties(
        read_table(spark, folder, "movements")
    )


def unusual_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outlier amounts per product, even where extreme data entry errors would mask them."""
    return outliers.unusual_amounts(read_table(spark, folder, "movements"))


def movement_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each movement's deviation from its counterparty's typical amount, product, currency and timing."""
    return anomalies.score_movement_anomalies(read_table(spark, folder, "movements"))


def counterparty_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster counterparties into five segments by activity, ticket size, direction and currency."""
    return segments.segment_counterparties(read_table(spark, folder, "movements"))


def liquidity_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Split each currency's history into regimes with different mean flows."""
    return regimes.detect_liquidity_regimes(read_table(spark, folder, "movements"))


def liquidity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to the balance per product and currency, and return its slope and projected balance."""
    return trend.fit_liquidity_trend(
        *read_tables(spark, folder, "movements", "products")
    )


LIQUIDITY_TREND_SQL = f"""
    SELECT product_name, currency, count(*) AS n_days, regr_slope(y, x) AS slope_per_day,
           regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 30) AS projected_balance
    FROM (SELECT product_name, currency, value_date - min(value_date) OVER so_far AS x, sum(net_flow) OVER so_far AS y
          FROM (SELECT product_name, currency, value_date, sum({sql.NET}) AS net_flow
                FROM movements JOIN products USING (product_id) WHERE currency IS NOT NULL GROUP BY ALL)
          WINDOW so_far AS (PARTITION BY product_name, currency ORDER BY value_date))
    GROUP BY 1, 2 HAVING count(*) >= 2"""


def daily_flow_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily inflow and outflow per currency, and evaluate on the most recent quarter."""
    forecast_df = checkpoint_frame(
        forecast.forecast_daily_flow(read_table(spark, folder, "movements"))
    )
    log.info(
        "flow forecast on the held-out days: %s",
        forecast.evaluate_forecast(forecast_df).first().asDict(),
    )
    return forecast_df.drop("baseline_inflow", "baseline_outflow")


def negative_day_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of a PEN alert on each recent day, using only data available before that day."""
    risk_df = day_risk.negative_day_risk(read_table(spark, folder, "movements"))
    log.info(
        "alert risk on the held-out days: %s",
        day_risk.evaluate_risk_model(risk_df).first().asDict(),
    )
    return risk_df.drop("baseline")


def missing_product_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a product for movements that lack one, and evaluate on the most recent quarter."""
    predictions_df = staged(
        product_inference.infer_products(read_table(spark, folder, "movements"))
    )
    log.info(
        "product suggestions: %s",
        product_inference.evaluate_inference_accuracy(predictions_df).first().asDict(),
    )
    return predictions_df
