"""Sharding by jump consistent hashing.

Implements Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's shard depends only
on its key and the number of shards, with no hash ring or lookup table. Resharding from n to n + 1 shards moves
1 / (n + 1) of the rows, all to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, IntegralType

from cashtide.llm.documents import id_key
from cashtide.llm.shuffles import settled
from cashtide.scaling.ordering import with_running_totals

# Multiplier of the linear congruential generator specified in the paper.
MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key, using about ln(n_shards) jumps per key."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def compute_shard_id(df: DataFrame, n_shards: int, key: str = "doc_id") -> Column:
    """Return a shard id column. Integer keys are used directly and other types are hashed; null is a valid key."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    return jump_hash_udf(
        id_key(key)
        if isinstance(df.schema[key].dataType, IntegralType)
        else xxhash64(key)
    )


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard in key order.

    Rows with equal keys, including null, share a shard and are ordered by content hash; duplicate rows get separate
    slots. Existing ``shard`` and ``slot`` columns are replaced, other columns are preserved regardless of type, and
    empty input returns no rows. Slots are computed over key ranges, so no task has to hold an entire shard or all
    duplicates of a row.
    """
    df = df.drop("shard", "slot")
    atomic_cols = [
        col(f"`{field.name}`")
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    sharded = df.select(
        struct("*").alias("row"),
        compute_shard_id(df, n_shards, key).alias("shard"),
        col(key).alias("key"),
        xxhash64(*atomic_cols).alias("content"),
        monotonically_increasing_id().alias("number"),
    )
    # Row ids break ties, so duplicates can span ranges. They are materialized so that task retries cannot change them.
    ranked = with_running_totals(
        settled(sharded),
        ["key", "content", "number"],
        {"so_far": lit(1)},
        series=["shard"],
    )
    return ranked.select("row.*", "shard", (col("so_far") - 1).alias("slot"))


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": compute_shard_id(df, n_shards, key),
        "new_shard": compute_shard_id(df, new_n_shards, key),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are written by multiple tasks."""
    sharded = df.withColumn("shard", compute_shard_id(df, n_shards, key))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
