"""Test ML models against baselines on holdout data and check for data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit, when

from cashtide.models.anomalies import score_movement_anomalies
from cashtide.models.day_risk import negative_day_risk, evaluate_risk_model
from cashtide.models.forecast import forecast_daily_flow, evaluate_forecast
from cashtide.models.product_inference import (
    infer_products,
    evaluate_inference_accuracy,
)
from cashtide.models.segments import FEATURES, segment_counterparties
from cashtide.plans import estimates
from cashtide.plans.ledger import DAILY_NET_FLOW_SQL
from cashtide.scaling.scratch import checkpoint_frame
from cashtide.sources.tables import read_table
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    database,
    make_movement,
    collect_sorted_rows,
    table,
    write_tables,
)


def load_daily_net_flows(folder) -> pd.DataFrame:
    return (
        database(folder)
        .sql(DAILY_NET_FLOW_SQL)
        .df()
        .set_index(["currency", "value_date"])
    )


def overwrite_after_cutoff(movements, days_before_end: int, column: str, value):
    max_date = movements.agg(F.max("value_date")).first()[0]
    is_after_cutoff = datediff(lit(max_date), "value_date") < days_before_end
    return movements.withColumn(
        column, when(is_after_cutoff, value).otherwise(col(column))
    )


@pytest.fixture(scope="module")
def small_ledger(spark, data_dir):
    return read_table(spark, data_dir / "sf0.001", "movements")


@pytest.fixture(scope="module")
def patterned_tables(tmp_path_factory) -> str:
    """Write two years of movements with weekly seasonality, mixed with edge-case rows.

    Inflows peak on Mondays and outflows on Fridays. Each direction has its own product and description.
    """
    rng = random.Random(9)
    flow_patterns = [("ingreso", 0, 1, "collection"), ("egreso", 4, 2, "payroll")]
    records = [
        {
            "value_date": date,
            "direction": direction,
            "product_id": product,
            "description": f"{memo} {date:%j}",
        }
        | {
            "amount": f"{(900 if date.weekday() == peak_weekday else 100) * rng.uniform(0.7, 1.3):.2f}"
        }
        for date in pd.bdate_range("2023-01-02", "2024-12-31").date
        for direction, peak_weekday, product, memo in flow_patterns
    ]
    movements = [make_movement(-i, **record) for i, record in enumerate(records)]
    movements += [
        row for row in build_edge_case_tables()["movements"] if row["amount"] < 100
    ]
    return write_tables(tmp_path_factory.mktemp("patterned"), {"movements": movements})


def test_forecast_learns_weekly_seasonality(spark, patterned_tables, caplog):
    with caplog.at_level("INFO", "cashtide"):
        forecast = estimates.daily_flow_forecast(spark, patterned_tables).toPandas()
    holdout = forecast[forecast.currency == "PEN"].dropna()
    for flow_col in ("inflow", "outflow"):
        actual = holdout[flow_col].astype(float)
        assert (
            np.sqrt(((holdout[f"forecast_{flow_col}"] - actual) ** 2).mean())
            < 0.5 * actual.std()
        )
    assert "baseline_rmse" in caplog.text


def test_risk_model_learns_weekly_seasonality(spark, patterned_tables, caplog):
    with caplog.at_level("INFO", "cashtide"):
        predictions = estimates.negative_day_risk(spark, patterned_tables).collect()
    assert all(
        row.probability < 0.2 and not row.is_negative
        for row in predictions
        if row.value_date.weekday() == 0
    )
    assert all(
        row.probability > 0.8 and row.is_negative
        for row in predictions
        if row.value_date.weekday() == 4
    )
    assert len(predictions) > 120
    assert "baseline_mse" in caplog.text


def test_product_inference_learns_from_description(spark, patterned_tables, caplog):
    with caplog.at_level("INFO", "cashtide"):
        predictions = estimates.missing_product_inference(
            spark, patterned_tables
        ).where("movement_id <= 0")
    assert tuple(evaluate_inference_accuracy(predictions).first()) == (128, 1)
    assert "accuracy" in caplog.text


@pytest.mark.parametrize(
    ("scale", "limit"), [("sf0.001", 1.1), ("sf0.01", 1.1), ("sf0.1", 0.85)]
)
def test_forecast_rmse_against_mean_baseline(spark, data_dir, scale, limit):
    daily_flows = load_daily_net_flows(data_dir / scale)[["inflow", "outflow"]]
    dates = daily_flows.index.get_level_values("value_date")
    cutoff = dates.max() - pd.Timedelta(days=90)

    def reindex_to_business_days(start, end) -> pd.DataFrame:
        return daily_flows.reindex(
            pd.MultiIndex.from_product([["PEN", "USD"], pd.bdate_range(start, end)]),
            fill_value=0,
        )

    holdout = reindex_to_business_days(cutoff + pd.Timedelta(days=1), dates.max())
    training_means = (
        reindex_to_business_days(dates.min(), cutoff).groupby(level=0).mean()
    )
    baseline_rmse = np.sqrt(
        (holdout.sub(training_means, level=0) ** 2).to_numpy().mean()
    )

    result = checkpoint_frame(
        forecast_daily_flow(read_table(spark, data_dir / scale, "movements"))
    )
    forecast = result.toPandas().sort_values(["currency", "value_date"])
    assert len(forecast) == 2 * len(
        pd.bdate_range(cutoff + pd.Timedelta(days=1), cutoff + pd.Timedelta(days=120))
    )
    assert (forecast[["forecast_inflow", "forecast_outflow"]] >= 0).all(axis=None)
    backtest = forecast.dropna()
    assert backtest[["inflow", "outflow"]].to_numpy(float) == pytest.approx(
        holdout.to_numpy()
    )
    rmse = np.sqrt(
        (
            (
                backtest[["forecast_inflow", "forecast_outflow"]].to_numpy()
                - holdout.to_numpy()
            )
            ** 2
        ).mean()
    )
    assert rmse <= limit * baseline_rmse
    assert tuple(evaluate_forecast(result).first()) == pytest.approx(
        (rmse, baseline_rmse)
    )


def test_holdout_amounts_do_not_leak_into_forecast(small_ledger):
    columns = ["currency", "value_date", "forecast_inflow", "forecast_outflow"]
    perturbed = overwrite_after_cutoff(small_ledger, 90, "amount", 10**12)
    assert collect_sorted_rows(
        forecast_daily_flow(perturbed), *columns
    ) == collect_sorted_rows(forecast_daily_flow(small_ledger), *columns)


def test_forecast_is_robust_to_outliers_reversals_and_empty_series(spark):
    dates = pd.bdate_range("2023-01-02", "2024-06-28").date
    movements = [make_movement(i, date, "100") for i, date in enumerate(dates)]
    movements += [
        make_movement(-1, dates[300], "9999999999999"),
        make_movement(-2, dates[301], "-9999999999999"),
    ]
    movements += [make_movement(-3, dates[5], "-50", direction="egreso")]
    forecast = (
        forecast_daily_flow(table(spark, "movements", movements))
        .toPandas()
        .set_index("currency")
    )
    assert forecast.forecast_inflow["PEN"].between(90, 110).all()
    assert (forecast.forecast_inflow["USD"] == 0).all()
    assert (forecast.forecast_outflow == 0).all()


@pytest.mark.parametrize(
    "model", [forecast_daily_flow, negative_day_risk, infer_products]
)
def test_returns_no_predictions_without_training_data(spark, model):
    # The only movement on or before any model's cutoff falls on a Sunday and has a null currency and product.
    movements = [
        make_movement(1, "2024-01-07", currency=None, product_id=None),
        make_movement(2, "2024-04-06"),
    ]
    assert model(table(spark, "movements", movements)).collect() == []


@pytest.mark.parametrize(
    ("scale", "limit"), [("sf0.001", 1.15), ("sf0.01", 1.15), ("sf0.1", 0.9)]
)
def test_risk_model_mse_against_base_rate_baseline(spark, data_dir, scale, limit):
    daily_flows = load_daily_net_flows(data_dir / scale)
    cutoff = daily_flows.index.get_level_values("value_date").max() - pd.Timedelta(
        days=180
    )
    is_negative = daily_flows.net_flow["PEN"] < 0
    holdout = is_negative[is_negative.index > cutoff]
    baseline_mse = (
        (holdout - is_negative[is_negative.index <= cutoff].mean()) ** 2
    ).mean()

    result = negative_day_risk(read_table(spark, data_dir / scale, "movements"))
    predictions = result.toPandas().sort_values("value_date")
    assert list(zip(predictions.value_date, predictions.is_negative)) == list(
        zip(holdout.index.date, holdout)
    )
    assert predictions.probability.between(0, 1).all()
    mse = ((predictions.probability - predictions.is_negative) ** 2).mean()
    assert mse <= limit * baseline_mse
    assert tuple(evaluate_risk_model(result).first()) == pytest.approx(
        (mse, baseline_mse)
    )


def test_same_day_movements_do_not_leak_into_risk_score(small_ledger):
    inflow_predictions, outflow_predictions = (
        negative_day_risk(
            overwrite_after_cutoff(small_ledger, 30, "direction", direction)
        )
        .orderBy("value_date")
        .collect()
        for direction in ("ingreso", "egreso")
    )
    first_diff_index = next(
        i
        for i, (a, b) in enumerate(zip(inflow_predictions, outflow_predictions))
        if a.is_negative != b.is_negative
    )
    assert all(
        a.probability == b.probability
        for a, b in zip(inflow_predictions[: first_diff_index + 1], outflow_predictions)
    )


def test_risk_is_zero_without_negative_days_in_training_data(spark):
    movements = [
        make_movement(1, "2023-01-02"),
        make_movement(2, "2024-01-02", direction=None),
    ]
    assert collect_sorted_rows(
        negative_day_risk(table(spark, "movements", movements)),
        "probability",
        "is_negative",
    ) == [(0, True)]


@pytest.mark.parametrize(("scale", "margin"), [("sf0.001", 0), ("sf0.01", 0.05)])
def test_product_inference_accuracy_against_majority_class_baselines(
    spark, data_dir, scale, margin
):
    ledger = (
        database(data_dir / scale)
        .sql("SELECT * FROM movements")
        .df()
        .set_index("movement_id")
    )
    is_training = (
        ledger.value_date <= ledger.value_date.max() - pd.Timedelta(days=90)
    ) & ledger.product_id.notna()
    training = ledger[is_training]
    holdout = ledger[~is_training].dropna(subset="product_id")
    global_mode = training.product_id.mode()[0]
    counterparty_modes = training.groupby("counterparty", dropna=False).product_id.agg(
        lambda products: products.mode()[0]
    )

    result = checkpoint_frame(
        infer_products(read_table(spark, data_dir / scale, "movements"))
    )
    predicted = result.toPandas().set_index("movement_id").predicted_product_id
    assert sorted(predicted.index) == sorted(ledger.index[~is_training])
    assert set(predicted) <= set(training.product_id)
    accuracy = (predicted[holdout.index] == holdout.product_id).mean()
    assert accuracy >= (holdout.product_id == global_mode).mean()
    assert (
        accuracy
        >= (
            holdout.product_id
            == holdout.counterparty.map(counterparty_modes).fillna(global_mode)
        ).mean()
        + margin
    )
    assert tuple(evaluate_inference_accuracy(result).first()) == pytest.approx(
        (len(holdout), accuracy)
    )


def test_holdout_labels_do_not_leak_into_product_inference(spark):
    ledger = table(spark, "movements", build_edge_case_tables()["movements"])
    predictions = collect_sorted_rows(
        infer_products(ledger), "movement_id", "predicted_product_id"
    )
    assert (
        len(predictions)
        == ledger.where("product_id IS NULL OR value_date > '2024-06-01'").count()
    )
    assert {product for _, product in predictions} <= {1, 2, 3, 4, 99}
    relabelled = overwrite_after_cutoff(ledger, 90, "product_id", 777)
    assert (
        collect_sorted_rows(
            infer_products(relabelled), "movement_id", "predicted_product_id"
        )
        == predictions
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_segments_converge_with_inertia_no_worse_than_quantile_binning(
    spark, data_dir, tmp_path, tables
):
    folder = (
        data_dir / "sf0.01"
        if tables == "sample"
        else write_tables(tmp_path, build_edge_case_tables())
    )
    expected = database(folder).sql("""
        SELECT counterparty, ln(count(*)), avg(ln(1 + abs(amount))), count(*) FILTER (direction = 'ingreso') / count(*),
               count(*) FILTER (currency = 'USD') / count(*)
        FROM movements WHERE counterparty IS NOT NULL GROUP BY 1 ORDER BY 1""").df()
    actual = (
        segment_counterparties(read_table(spark, folder, "movements"))
        .toPandas()
        .sort_values("counterparty")
    )
    assert list(actual.counterparty) == list(expected.counterparty)
    features = actual[list(FEATURES)]
    assert features.to_numpy() == pytest.approx(expected.iloc[:, 1:].to_numpy())

    scaled_features = features / features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(actual.segment).mean()
    nearest_segment = centroids.index[
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert set(actual.segment) <= set(range(5))
    assert (nearest_segment == actual.segment).mean() >= 0.9
    for name in FEATURES:
        assert (
            compute_inertia(actual.segment)
            <= compute_inertia(
                (features[name].rank(method="first") - 1) * 5 // len(actual)
            )
            + 1e-9
        )


def test_counterparties_with_identical_features_share_segment(spark):
    movements = [make_movement(i, counterparty=str(i)) for i in range(12)]
    assert (
        len(
            set(
                collect_sorted_rows(
                    segment_counterparties(table(spark, "movements", movements)),
                    "segment",
                )
            )
        )
        == 1
    )


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = random.Random(8)
    mondays = pd.date_range("2024-01-01", periods=60, freq="7D").date
    profiles = {
        "small": (100, 1, "PEN"),
        "large": (100_000, 2, "USD"),
        None: (3000, None, None),
    }
    inliers = [
        {"value_date": date, "amount": f"{base_amount * rng.uniform(0.8, 1.2):.2f}"}
        | {"product_id": product, "currency": currency, "counterparty": name}
        for name, (base_amount, product, currency) in profiles.items()
        for date in mondays
    ]
    # Each injected value is either typical of a different counterparty or absent from the rest of the data.
    anomalies = {
        "amount": {"amount": "100000"},
        "product": {"product_id": 2},
        "currency": {"currency": "USD"},
    }
    anomalies["timing"] = {"value_date": "2024-01-06"}
    records = [
        *[inliers[0] | overrides for overrides in anomalies.values()],
        *inliers,
        inliers[0] | {"counterparty": "newcomer"},
    ]
    ledger = table(
        spark,
        "movements",
        [make_movement(i, **record) for i, record in enumerate(records)],
    )
    ranked = score_movement_anomalies(ledger).orderBy(desc("anomaly_score")).collect()
    assert len(ranked) == len(records)
    assert {row.movement_id: row.main_reason for row in ranked[:4]} == dict(
        enumerate(anomalies)
    )
    assert all(
        0 <= row.anomaly_score < ranked[3].anomaly_score / 2 for row in ranked[4:]
    )


def test_new_counterparty_is_scored_against_global_distribution(spark):
    records = [make_movement(i) for i in range(98)] + [
        make_movement(98, counterparty="ordinary")
    ]
    records.append(
        make_movement(
            99, "2024-01-07", counterparty="odd", product_id=2, currency="USD"
        )
    )
    scores = score_movement_anomalies(table(spark, "movements", records)).where(
        "movement_id >= 98"
    )
    inlier_scores, outlier_scores = collect_sorted_rows(
        scores, "product_score", "currency_score", "timing_score"
    )
    assert inlier_scores == (0, 0, 0)
    assert outlier_scores == pytest.approx([np.log(99)] * 3)


def test_all_edge_case_movements_get_finite_anomaly_scores(spark):
    movements = build_edge_case_tables()["movements"]
    scores = score_movement_anomalies(table(spark, "movements", movements)).toPandas()
    assert sorted(scores.movement_id) == sorted(row["movement_id"] for row in movements)
    assert np.isfinite(scores.anomaly_score).all()
