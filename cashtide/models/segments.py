"""Segment counterparties by trading behaviour with k-means clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode, stddev_pop

from cashtide.conventions import INFLOW
from cashtide.scaling.ordering import with_running_totals
from cashtide.scaling.scratch import staged

FEATURES = {
    "log_count": "ln(count(*))",
    "log_ticket": "avg(log1p(abs(amount)))",
    "inflow_share": f"count_if(direction = '{INFLOW}') / count(*)",
    "usd_share": "count_if(currency = 'USD') / count(*)",
}
# A feature with a standard deviation below this is constant up to rounding error.
MIN_SPREAD = 1e-9
# Stop iterating once at most this fraction of counterparties would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.02

_SCALED_COLUMNS = [f"scaled_{name}" for name in FEATURES]
Centroids = list[list[float]]


def segment_counterparties(movements: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each non-null counterparty's features and its zero-based ``segment``.

    Features are scaled to unit variance. Centroids are initialized from the best equal-frequency binning of a single
    feature, and no iteration can increase the within-cluster sum of squares. There is no random initialization, and
    the result is never worse than that binning. Only per-segment aggregates are collected to the driver.
    """
    features = [expr(f"{formula} AS {name}") for name, formula in FEATURES.items()]
    profiles = staged(
        movements.filter("counterparty IS NOT NULL")
        .groupBy("counterparty")
        .agg(*features)
    )
    n_counterparties, *stddevs = profiles.agg(
        count("*"), *map(stddev_pop, FEATURES)
    ).first()
    if not n_counterparties:
        return profiles.withColumn("segment", lit(0))
    scales = {
        name: 1 / stddev if stddev > MIN_SPREAD else 0.0
        for name, stddev in zip(FEATURES, stddevs)
    }
    points = profiles.withColumns(
        {f"scaled_{name}": col(name) * scale for name, scale in scales.items()}
    )

    centroids = _init_centroids(points, n_counterparties, n_segments)
    means, _ = _update_centroids(points, centroids, centroids)
    while True:
        next_means, n_reassigned = _update_centroids(points, means, centroids)
        if n_reassigned <= CONVERGENCE_THRESHOLD * n_counterparties:
            return points.withColumn("segment", _nearest_centroid(centroids)).drop(
                *_SCALED_COLUMNS
            )
        centroids, means = means, next_means


def _init_centroids(points: DataFrame, n_points: int, n_bins: int) -> Centroids:
    """Return the bin means for the feature whose equal-frequency bins minimize the within-bin sum of squares."""
    feature_values = points.select(
        "counterparty",
        *_SCALED_COLUMNS,
        posexplode(array(*FEATURES)).alias("feature", "value"),
    )
    ranked = with_running_totals(
        feature_values, ["value", "counterparty"], {"rank": lit(1)}, series=["feature"]
    )
    inertia = expr(
        f"count(*) * ({' + '.join(f'var_pop({name})' for name in _SCALED_COLUMNS)}) AS scatter"
    )
    bins = ranked.groupBy(
        "feature", expr(f"(rank - 1) * {n_bins} DIV {n_points} AS band")
    ).agg(inertia, _mean_feature_vector())
    candidates = bins.groupBy("feature").agg(
        F.sum("scatter").alias("scatter"),
        expr("sort_array(collect_list(struct(band, mean))).mean AS means"),
    )
    return candidates.orderBy("scatter", "feature").first().means


def _update_centroids(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> tuple[Centroids, int]:
    """Run one k-means step, returning the new centroids and the count of points reassigned since ``prev_centroids``."""
    assigned = points.withColumns(
        {
            "segment": _nearest_centroid(centroids),
            "earlier": _nearest_centroid(prev_centroids),
        }
    )
    segments = (
        assigned.groupBy("segment")
        .agg(_mean_feature_vector(), expr("count_if(segment != earlier) AS moved"))
        .collect()
    )
    means = {row.segment: row.mean for row in segments}
    return [
        means.get(index, centroid) for index, centroid in enumerate(centroids)
    ], sum(row.moved for row in segments)


def _nearest_centroid(centroids: Centroids) -> Column:
    centroid_literals = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    squared_distance = " + ".join(
        f"pow({name} - centre[{index}], 2)"
        for index, name in enumerate(_SCALED_COLUMNS)
    )
    return expr(
        f"array_min(transform(array({centroid_literals}), (centre, number) -> struct({squared_distance}, number))).number"
    )


def _mean_feature_vector() -> Column:
    return expr(
        f"array({', '.join(f'avg({name})' for name in _SCALED_COLUMNS)}) AS mean"
    )
