"""Score movements by how far they deviate from their counterparty's profile, to prioritize a review queue.

Profiles are leave-one-out estimates that exclude the movement being scored, smoothed with a ledger-wide prior. New
counterparties are therefore compared with the whole ledger, and established ones with their own history. Movements
with a null counterparty share one profile.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cashtide.scaling.joins import join_lookup
from cashtide.scaling.scratch import staged

# Weight of the ledger-wide prior, as a pseudo-count of movements.
PRIOR_MOVEMENTS = 5
# Variance floor for log amounts, so a one-cent change in a fixed instalment is not scored as an anomaly.
MIN_SIZE_VARIANCE = 0.01

# Maps each low-cardinality categorical feature to its source column.
CATEGORICAL_FEATURES = {
    "product": "product_id",
    "currency": "currency",
    "timing": "weekday",
}

_MOMENTS = ("n", "total", "squares")


def score_movement_anomalies(movements: DataFrame) -> DataFrame:
    """Return one row per movement with per-feature scores, their sum ``anomaly_score``, and the ``main_reason``.

    All scores share one scale: the natural log of the likelihood ratio between the counterparty's most likely
    amount, product, currency or weekday and the observed one. A typical movement scores near 0.
    """
    output_cols = [
        "movement_id",
        "value_date",
        "counterparty",
        "product_id",
        "currency",
        "amount",
    ]
    features = movements.selectExpr(
        *output_cols,
        "weekday(value_date) AS weekday",
        "log1p(abs(double(amount))) AS size",
    )
    scores = {"amount": _amount_score()}
    scores |= {
        feature: expr(f"ln(usual_{feature} / weights[{_category_hash_expr(feature)}])")
        for feature in CATEGORICAL_FEATURES
    }
    score_structs = ", ".join(
        f"struct({feature}_score AS score, '{feature}' AS aspect)" for feature in scores
    )
    return (
        join_lookup(
            features,
            staged(_build_counterparty_profiles(features)),
            ["counterparty"],
            match_nulls=True,
        )
        .select(
            *output_cols,
            *[score.alias(f"{feature}_score") for feature, score in scores.items()],
        )
        .withColumn(
            "anomaly_score", expr(" + ".join(f"{feature}_score" for feature in scores))
        )
        .withColumn("main_reason", expr(f"greatest({score_structs}).aspect"))
    )


def _build_counterparty_profiles(features: DataFrame) -> DataFrame:
    """Return one row per counterparty with its log-amount moments and a weight for each observed category.

    The size of the weight map is bounded by the number of products, currencies and weekdays, regardless of row count.
    """
    global_moments = {
        name: F.sum(name).over(Window.partitionBy("aspect")) for name in _MOMENTS
    }
    priors = _aggregate_by_category(features, []).select(
        "choice",
        (col("n") / global_moments["n"]).alias("share"),
        (F.max("n").over(Window.partitionBy("aspect")) / global_moments["n"]).alias(
            "largest_share"
        ),
        (global_moments["total"] / global_moments["n"]).alias("ledger_mean"),
        (global_moments["squares"] / global_moments["n"]).alias("ledger_mean_square"),
    )
    category_stats = join_lookup(
        _aggregate_by_category(features, ["counterparty"]), priors, ["choice"]
    )
    # Every feature covers all of a counterparty's movements, so the moments can be summed over any one of them.
    agg_exprs = [
        f"sum({name}) FILTER (WHERE aspect = 'timing') AS {name}" for name in _MOMENTS
    ]
    agg_exprs += [
        f"max({name}) AS {name}" for name in ("ledger_mean", "ledger_mean_square")
    ]
    # A new counterparty's most likely category is the ledger-wide mode, even if it has never used that category.
    mode_weight = f"max(greatest(weight, {PRIOR_MOVEMENTS} * largest_share))"
    agg_exprs += [
        f"{mode_weight} FILTER (WHERE aspect = '{feature}') AS usual_{feature}"
        for feature in CATEGORICAL_FEATURES
    ]
    return (
        category_stats.withColumn("weight", expr(f"n - 1 + {PRIOR_MOVEMENTS} * share"))
        .groupBy("counterparty")
        .agg(
            *map(expr, agg_exprs),
            expr("map_from_entries(collect_list(struct(choice, weight))) AS weights"),
        )
    )


def _aggregate_by_category(features: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the count, sum and sum of squares of log amounts by ``group_keys``, feature and category."""
    combinations = features.groupBy(*group_keys, *CATEGORICAL_FEATURES.values()).agg(
        count("*").alias("n"),
        F.sum("size").alias("total"),
        expr("sum(size * size) AS squares"),
    )
    if group_keys:
        combinations = combinations.repartition(*group_keys)
    stack_args = ", ".join(
        f"'{feature}', {_category_hash_expr(feature)}"
        for feature in CATEGORICAL_FEATURES
    )
    unpivoted = combinations.selectExpr(
        *group_keys,
        *_MOMENTS,
        f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (aspect, choice)",
    )
    return unpivoted.groupBy(*group_keys, "aspect", "choice").agg(
        *[F.sum(name).alias(name) for name in _MOMENTS]
    )


def _category_hash_expr(feature: str) -> str:
    return f"xxhash64('{feature}', {CATEGORICAL_FEATURES[feature]})"


def _amount_score() -> Column:
    weight = f"(n - 1 + {PRIOR_MOVEMENTS})"
    mean = f"(total - size + {PRIOR_MOVEMENTS} * ledger_mean) / {weight}"
    mean_square = (
        f"(squares - size * size + {PRIOR_MOVEMENTS} * ledger_mean_square) / {weight}"
    )
    return expr(
        f"pow(size - {mean}, 2) / (2 * greatest({mean_square} - pow({mean}, 2), {MIN_SIZE_VARIANCE}))"
    )
