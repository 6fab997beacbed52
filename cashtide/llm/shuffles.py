"""Shuffle helpers that keep partitions balanced under key skew."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    isnull,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cashtide.scaling.scratch import staged
from cashtide.scaling.sizes import shuffle_partitions

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Hot keys are detected by sampling, which affects only how rows are partitioned, never which rows are returned.
HOT_KEY_SAMPLE = 0.01
HOT_KEYS_PER_PARTITION = 16
MAX_HOT_KEYS = 2**19


def settled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and let Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return staged(df)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def join_split(
    rows: DataFrame, lookup: DataFrame, on: list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that grows with the corpus, allowing Spark to split skewed partitions of ``rows``.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle, which is not the
    case after an aggregation on the join key. Rebalancing the lookup adds the required shuffle.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def find_duplicate_keys(
    source: DataFrame, extract_keys: Callable[[DataFrame], DataFrame], place: Column
) -> DataFrame:
    """Return the rows of ``extract_keys(source)`` whose ``key`` occurs more than once, using a single shuffle.

    All rows with the same key get the same ``frequency`` and ``home``, their minimum ``place``. For hot keys, both
    values come from a sample, so their rows need not be co-located and can be salted by input partition.
    """
    hot_keys = _find_hot_keys(
        extract_keys(source.sample(HOT_KEY_SAMPLE, seed=0)), place
    )
    joined = extract_keys(source).join(
        broadcast(hot_keys), col("key") == col("hot.key"), "left"
    )
    salted_key = when(isnull("hot"), col("key")).otherwise(
        xxhash64("key", spark_partition_id())
    )
    key_window = Window.partitionBy("key")
    with_stats = joined.withColumn("key", salted_key).withColumns(
        {
            "frequency": count("*").over(key_window),
            "home": F.min(place).over(key_window),
        }
    )
    hot_key_overrides = {
        name: coalesce(f"hot.{name}", name) for name in ("key", "frequency", "home")
    }
    return with_stats.withColumns(hot_key_overrides).filter("frequency > 1").drop("hot")


def _find_hot_keys(sampled: DataFrame, place: Column) -> DataFrame:
    """Return duplicate keys with at least ``1 / max_keys`` of the sample, which limits them to ``max_keys``."""
    max_keys = min(HOT_KEYS_PER_PARTITION * shuffle_partitions(sampled), MAX_HOT_KEYS)
    counts = settled(
        sampled.groupBy("key").agg(count("*").alias("n"), F.min(place).alias("home"))
    )
    hot_keys = counts.filter(
        (col("n") > 1) & (col("n") * max_keys >= counts.agg(F.sum("n")).scalar())
    )
    return hot_keys.select(
        struct("key", "home", ceil(col("n") / HOT_KEY_SAMPLE).alias("frequency")).alias(
            "hot"
        )
    )
