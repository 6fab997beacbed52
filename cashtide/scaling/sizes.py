"""DataFrame size estimation and size-based partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Spark assigns at most one scan task per this many input bytes.
SCAN_BYTES_PER_TASK = 4 * 2**20
# Input size that justifies a separate task for expensive operations such as text parsing.
COSTLY_BYTES_PER_TASK = 128 * 2**10
# Hash table memory overhead per row, and per value or collection element.
ROW_BYTES = 32
VALUE_BYTES = 16
# A table that is only aggregated needs at most one task per this many bytes.
TOTALS_BYTES_PER_TASK = 32 * 2**20
MAX_TASKS = 2**31 - 1


def estimate_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_bytes(df: DataFrame) -> int:
    """Scan ``df`` to approximate its in-memory hash table size, which can far exceed its compressed file size."""
    size_exprs = [
        _column_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    return (
        coalesce_by_size(df)
        .selectExpr(f"coalesce(sum({' + '.join([f'{ROW_BYTES}L', *size_exprs])}), 0)")
        .first()[0]
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return True if the plan only scans, filters and projects, so rereading is cheaper than materialising."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition a small DataFrame so expensive per-row work doesn't leave cores idle. Large ones are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_bytes(df)
    n_tasks = min(n_cores, size_bytes // COSTLY_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks, *partition_keys)
        if n_tasks > 1 and size_bytes < n_cores * SCAN_BYTES_PER_TASK
        else df
    )


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce a stored table based on its estimated size. With one partition, grouping and sorting need no shuffle."""
    return df.coalesce(min(estimate_bytes(df) // TOTALS_BYTES_PER_TASK + 1, MAX_TASKS))


def _column_size_expr(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _column_size_expr(f"{column}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return f"{VALUE_BYTES} + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType | MapType):
        return f"{VALUE_BYTES} * (1 + greatest(size({column}), 0))"
    return str(VALUE_BYTES)
