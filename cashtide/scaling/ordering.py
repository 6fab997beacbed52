"""Running totals and lag over ordered data that is too large for one window partition.

A plain window processes an entire currency or ranking in one task. This module range-partitions the rows into
slices of roughly equal size using sampled boundaries. Windows run within each slice, and one row per slice
carries over the state from preceding slices. Sampling affects only load balancing; results are exact for any
choice of boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lag,
    lit,
    struct,
    try_element_at,
    when,
)

from cashtide.scaling.joins import broadcast_if_small, join_on
from cashtide.scaling.scratch import checkpoint_frame
from cashtide.scaling.sizes import shuffle_partitions

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
MAX_SLICES = 2**15


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    series: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum column for each entry in ``totals``. The summed values must be non-null.

    ``order_by`` is ascending and must be unique within a series. Sums are partitioned by the ``series`` columns.
    """
    sliced_df, _ = _assign_slices(df.withColumn("_key", struct(*series, *order_by)))
    partition_keys = [*series, "_slice"]
    # One task processes all slice totals of a series, at most MAX_SLICES rows. If series is empty, Spark warns
    # about the unpartitioned window.
    offset_window = (
        Window.partitionBy(*series)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*partition_keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *partition_keys,
            *[
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in totals
            ],
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        (
            F.sum(value).over(running_window) + coalesce(f"_carried_{name}", lit(0))
        ).alias(name)
        for name, value in totals.items()
    ]
    joined_df = join_on(
        sliced_df,
        broadcast_if_small(offsets_df),
        partition_keys,
        "left",
        match_nulls=True,
    )
    return joined_df.select(*df.columns, *running_totals)


def with_previous_row(df: DataFrame) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row when sorted by all columns. Rows must be distinct."""
    sliced_df, boundaries = _assign_slices(df.withColumn("_key", struct(*df.columns)))
    previous_in_slice = lag(struct(*df.columns)).over(
        Window.partitionBy("_slice").orderBy(*df.columns)
    )
    # Each boundary is the last row of its slice, so it precedes the first row of the next slice.
    previous_row = coalesce(previous_in_slice, get(boundaries, col("_slice") - 1))
    return sliced_df.select(*df.columns, previous_row.alias("previous"))


def _assign_slices(keyed_df: DataFrame) -> tuple[DataFrame, Column]:
    """Add ``_slice``, the number of boundaries below ``_key``, and also return the sorted boundary array."""
    n_slices = min(SLICES_PER_PARTITION * shuffle_partitions(keyed_df), MAX_SLICES)
    # The sample size depends on the slice count, not the table size.
    fraction = min(1.0, SAMPLES_PER_SLICE * n_slices / max(keyed_df.count(), 1))
    boundaries_expr = f"filter(sort_array(collect_list(_key)), (key, i) -> (i + 1) % {SAMPLES_PER_SLICE} = 0)"
    sample_df = keyed_df.sample(fraction, seed=0)
    boundaries = checkpoint_frame(
        sample_df.selectExpr(f"slice({boundaries_expr}, 1, {n_slices - 1}) AS cuts")
    ).scalar()

    # Binary search over the boundaries, using one projection per step.
    slice_index = col("_slice")
    sliced_df = keyed_df.withColumn("_slice", lit(0))
    for bit in reversed(range((n_slices - 1).bit_length())):
        candidate_index = slice_index + 2**bit
        exceeds_boundary = try_element_at(boundaries, candidate_index) < col("_key")
        sliced_df = sliced_df.withColumn(
            "_slice", when(exceeds_boundary, candidate_index).otherwise(slice_index)
        )
    return sliced_df, boundaries
