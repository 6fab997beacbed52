"""Approximate aggregations that use fixed-size sketches to avoid shuffling every counterparty or amount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from cashtide.operators.catalog import enrich_with_product, join_known_products
from cashtide.operators.flows import DAILY_KEYS, by_month, format_months
from cashtide.operators.liquidity import cumulative_window
from cashtide.operators.selections import match_selections, with_canonical_filter_id

# 2^14 HyperLogLog buckets: a standard error of 0.8% in at most 16 KB.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# A frequent-items sketch of this size has an error below 0.1% of the row count.
MAX_TRACKED_COUNTERPARTIES = 3000
# Number of intermediate groups that the per-task sketches are merged into.
MERGE_GROUPS = 256
# A single task merges all partial sketches of a group, so large scans are coalesced to at most this many partitions.
MAX_PARTIAL_SUMMARIES = 20_000


def approx_active_counterparties(movements: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counterparty counts per currency."""
    monthly = (
        movements.coalesce(MAX_PARTIAL_SUMMARIES)
        .groupBy(by_month(), "currency")
        .agg(*_count_and_sketch())
    )
    cumulative_sketch = hll_union_agg("sketch").over(cumulative_window(time="month"))
    estimates = {
        "active_counterparties": hll_sketch_estimate("sketch"),
        "counterparties_to_date": hll_sketch_estimate(cumulative_sketch),
    }
    return format_months(monthly.withColumns(estimates).drop("sketch"))


def counterparty_sketches(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Return a row count and counterparty sketch per date, currency and product, the grain of dashboard filters."""
    rows = movements.select(*DAILY_KEYS, "product_id", "counterparty", "movement_id")
    return (
        enrich_with_product(rows, products)
        .groupBy(*DAILY_KEYS, "product_name")
        .agg(*_count_and_sketch())
    )


def approx_filtered_counterparties(
    sketches: DataFrame, selections: DataFrame
) -> DataFrame:
    """Count movements and estimate distinct counterparties per selection, using only :func:`counterparty_sketches`.

    Estimates vary slightly with sketch merge order, so equivalent selections share a single estimate.
    """
    with_canonical_ids = with_canonical_filter_id(selections)
    merged = (
        match_selections(sketches, with_canonical_ids.filter("filter_id = first_twin"))
        .groupBy("first_twin")
        .agg(
            F.sum("n_movements").alias("n_movements"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    return with_canonical_ids.join(merged, "first_twin", "left").selectExpr(
        "filter_id",
        "coalesce(n_movements, 0) AS n_movements",
        "coalesce(hll_sketch_estimate(sketch), 0) AS n_counterparties",
    )


def approx_ticket_quantiles(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of amounts per product and currency. Each is a value from its group."""
    amounts = join_known_products(
        movements.select("movement_id", "product_id", "currency", "amount"), products
    )
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        amounts.coalesce(MAX_PARTIAL_SUMMARIES)
        .groupBy("product_name", "currency")
        .agg(
            count("*").alias("n_movements"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_frequent_counterparties(
    movements: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find all counterparties with at least ``min_share`` of the movements that have a counterparty.

    The result may include false positives, but none below half of ``min_share``. Each task builds its sketch in
    one pass, and sketches are merged in two stages so that no single task receives all of them.
    """
    threshold = 0.75 * min_share
    if threshold * MAX_TRACKED_COUNTERPARTIES < 10:
        raise ValueError(
            f"a share of {min_share} is too small to tell apart from the summary's error"
        )
    partial_top_k = (
        movements.filter("counterparty IS NOT NULL")
        .select(
            "counterparty",
            pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k(counterparty, {MAX_TRACKED_COUNTERPARTIES}, {MAX_TRACKED_COUNTERPARTIES}) AS top"
            ),
            count("*").alias("n"),
        )
    )
    totals = partial_top_k.agg(
        F.sum("n").alias("total_movements"), flatten(collect_list("top")).alias("top")
    )
    return (
        totals.selectExpr("inline(top)", "total_movements")
        .groupBy(col("item").alias("counterparty"))
        .agg(
            F.sum("count").alias("estimated_movements"),
            F.max("total_movements").alias("total_movements"),
        )
        .filter(col("estimated_movements") >= threshold * col("total_movements"))
    )


def _count_and_sketch() -> list[Column]:
    # Hash the names first: the HLL sketch ignores empty strings, which are valid counterparty names.
    counterparty_hash = when(isnotnull("counterparty"), xxhash64("counterparty"))
    return [
        count("*").alias("n_movements"),
        hll_sketch_agg(counterparty_hash, DISTINCT_PRECISION).alias("sketch"),
    ]
