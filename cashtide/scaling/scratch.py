"""Materialise intermediate results on shared storage, so that jobs tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from cashtide.scaling.sizes import coalesce_by_size
from cashtide.sources.filesystem import NewFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[NewFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the active checkpoint folder. Only local mode may use a temporary fallback."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="cashtide-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on shared storage that is removed when its :func:`scratch_scope` or the application exits."""
    folder = NewFolder(
        spark, f"{get_shared_folder(spark)}/cashtide-{purpose}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created in the block on exit, so that they don't accumulate in long-running jobs."""
    folders: list[NewFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint a small DataFrame to truncate its lineage and avoid rescanning its input on reuse."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame of any size as a scratch Parquet table, enabling column pruning and size statistics."""
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stage_with_totals(frame: DataFrame, **totals: Column) -> tuple[DataFrame, dict]:
    """Return the :func:`staged` DataFrame and the ``totals`` aggregates, reading back only the columns they need.

    An ``Observation`` would avoid that read, but in Spark 4.1 it leaves the session unable to apply MLlib models.
    """
    staged_df = staged(frame)
    return (
        staged_df,
        coalesce_by_size(staged_df)
        .agg(*[total.alias(name) for name, total in totals.items()])
        .first()
        .asDict(),
    )
