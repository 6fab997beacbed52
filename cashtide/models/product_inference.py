"""Predict the product of a movement with a naive Bayes classifier.

Training is a single count by feature and product. The model is kept as a DataFrame and joined to the movements it
scores, so it scales to any number of counterparties and memos.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, isnotnull, lit

from cashtide.scaling.joins import join_lookup
from cashtide.scaling.scratch import checkpoint_frame, staged

# Smoothing pseudo-count per feature, distributed over the products in proportion to their priors.
PRIOR_MOVEMENTS = 2
SIZE_BANDS_PER_DOUBLING = 2


def infer_products(movements: DataFrame, holdout_days: int = 90) -> DataFrame:
    """Return ``predicted_product_id`` for movements without a product and, for evaluation, the holdout period.

    The model is trained on all other movements. Returns no rows if the training set is empty.
    """
    daily_counts = checkpoint_frame(
        movements.groupBy("value_date", "product_id").count()
    )
    cutoff = daily_counts.agg(
        date_sub(F.max("value_date"), holdout_days).cast("string")
    ).first()[0]
    is_training = isnotnull("product_id") & (
        col("value_date") <= lit(cutoff).cast("date")
    )
    priors = _product_priors(daily_counts.filter(is_training))
    feature_weights = staged(
        _compute_feature_weights(
            _extract_hashed_features(movements.filter(is_training)), priors
        )
    )

    add_arrays_expr = "(so_far, more) -> zip_with(so_far, more, (a, b) -> a + b)"
    best_product_expr = (
        "element_at(products, int(array_position(scores, array_max(scores))))"
    )
    return (
        join_lookup(
            _extract_hashed_features(movements.filter(~is_training)),
            feature_weights,
            ["clue"],
            "left",
        )
        .groupBy("movement_id", "product_id")
        # Sort to fix the summation order, so near ties resolve deterministically.
        .agg(expr("sort_array(collect_list(evidence)) AS found"))
        .withColumn("products", priors)
        .filter("size(products) > 0")
        .withColumn(
            "scores", expr(f"aggregate(found, products.log_share, {add_arrays_expr})")
        )
        .selectExpr(
            "movement_id",
            "product_id",
            f"{best_product_expr}.product_id AS predicted_product_id",
        )
    )


def evaluate_inference_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of predictions that have a known product, and their accuracy."""
    return predictions.selectExpr(
        "count(product_id) AS n_held_out",
        "avg(int(product_id = predicted_product_id)) AS accuracy",
    )


def _extract_hashed_features(movements: DataFrame) -> DataFrame:
    """Return one row per movement and hashed feature: amount band, counterparty and each part of the description.

    The counterparty name is stripped from the description because it is already a feature. Serial numbers are
    masked so that memos with the same template map to the same feature.
    """
    amount_band_expr = (
        f"string(floor(log2(1 + abs(double(amount))) * {SIZE_BANDS_PER_DOUBLING}))"
    )
    memo_expr = "regexp_replace(replace(coalesce(description, ''), coalesce(counterparty, '')), '[0-9]+', '#')"
    features_expr = f"posexplode(array({amount_band_expr}, counterparty) || array_remove(split({memo_expr}, ' - '), '')) AS (place, fact)"
    exploded = movements.selectExpr("movement_id", "product_id", features_expr)
    return exploded.selectExpr(
        "movement_id", "product_id", "xxhash64(least(place, 2), fact) AS clue"
    )


def _product_priors(counts: DataFrame) -> Column:
    """Return an array of the training set's product ids and their prior probabilities, sorted by id."""
    totals = counts.groupBy("product_id").agg(F.sum("count").alias("n"))
    collected = totals.selectExpr(
        "sort_array(collect_list(struct(product_id, n))) AS products",
        "sum(n) AS n_rows",
    )
    priors_expr = "transform(products, p -> struct(p.product_id, p.n / n_rows AS share, ln(p.n / n_rows) AS log_share))"
    return checkpoint_frame(collected.selectExpr(f"{priors_expr} AS products")).scalar()


def _compute_feature_weights(features: DataFrame, priors: Column) -> DataFrame:
    """Compute each feature's contribution to the log-probability of every product in ``priors``."""
    log_lift_expr = f"log1p(coalesce(try_element_at(seen, p.product_id), 0) / ({PRIOR_MOVEMENTS} * p.share))"
    return (
        features.groupBy("clue", "product_id")
        .count()
        .groupBy("clue")
        .agg(expr("map_from_entries(collect_list(struct(product_id, count))) AS seen"))
        .withColumn("products", priors)
        .selectExpr("clue", f"transform(products, p -> {log_lift_expr}) AS evidence")
    )
