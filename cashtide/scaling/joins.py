"""Joins that broadcast only after a size check and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cashtide.scaling.scratch import checkpoint_frame, staged
from cashtide.scaling.sizes import (
    estimate_bytes,
    is_plain_scan,
    measure_bytes,
    shuffle_partitions,
)

# Broadcast a DataFrame if its measured size is within BROADCAST_BYTES. Spark estimates a scan by its compressed size,
# which can be 1,000x too low, so trust the estimate only up to SMALL_ESTIMATE_BYTES (a safety margin of over 30,000x).
SMALL_ESTIMATE_BYTES = 8 * 2**10
BROADCAST_BYTES = 256 * 2**20

# Hot keys are detected by sampling, which affects only partitioning and never the join result.
KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 50_000
SALTS_PER_PARTITION = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes the size check. Intended for join keys that cannot be skewed.

    Otherwise add a sort-merge join hint, since Spark might still broadcast based on its own size estimate.
    """
    df, can_broadcast = _check_broadcast_size(df)
    return broadcast(df) if can_broadcast else df.hint("merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table with few rows per key.

    A small lookup is broadcast. Otherwise each hot key is salted in proportion to its frequency, and only
    the lookup rows for those keys are replicated. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. Set ``match_nulls`` to use null-safe equality on the join keys.
    """
    lookup, can_broadcast = _check_broadcast_size(lookup)
    if can_broadcast:
        return join_on(rows, broadcast(lookup), keys, how, match_nulls=match_nulls)

    hot_keys_df = broadcast(checkpoint_frame(_find_hot_keys(rows, keys)))
    n_salts = coalesce("_salts", lit(1))
    salted_df = join_on(rows, hot_keys_df, keys, "left", match_nulls=True)
    salted_df = salted_df.withColumn(
        "_salt", pmod(xxhash64(*rows.columns), n_salts)
    ).drop("_salts")
    replicated_df = join_on(lookup, hot_keys_df, keys, "left", match_nulls=True)
    replicated_df = replicated_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop("_salts")
    return join_on(
        salted_df,
        replicated_df.hint("merge"),
        [*keys, "_salt"],
        how,
        match_nulls=match_nulls,
    ).drop("_salt")


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join, optionally null-safe, preserving the left side's column order."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys with their salt count in ``_salts``, omitting keys too rare to need salting."""
    required_salts = ceil(count("*") / (KEY_SAMPLE * ROWS_PER_SALT))
    n_salts = least(
        required_salts, lit(SALTS_PER_PARTITION * shuffle_partitions(rows))
    ).alias("_salts")
    hot_keys_df = (
        rows.select(*keys)
        .sample(KEY_SAMPLE, seed=0)
        .groupBy(*keys)
        .agg(n_salts)
        .filter("_salts > 1")
    )
    return hot_keys_df.orderBy(desc("_salts")).limit(MAX_HOT_KEYS)


def _check_broadcast_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``(df, can_broadcast)``. If ``df`` must be measured and is not a plain scan, stage it first."""
    if estimate_bytes(df) <= SMALL_ESTIMATE_BYTES:
        return df, True
    if not is_plain_scan(df):
        df = staged(df)
    return df, measure_bytes(df) <= BROADCAST_BYTES
