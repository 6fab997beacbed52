"""Read input tables, each stored at ``<directory>/<name>.parquet`` as a single file or a directory of files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cashtide.schemas import TABLES

# Streams process a backlog in micro-batches of this size, so that a failure replays only one batch.
BATCH_BYTES = 256 * 2**30


def table_path(directory: str, name: str) -> str:
    """Return the path of the named table in ``directory``."""
    return f"{directory}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(directory, name))


def read_tables(spark: SparkSession, directory: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, directory, name) for name in names]


def file_stream(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that processes each file once, in micro-batches of about ``batch_bytes``."""
    # By default Spark skips files over a week older than the newest one, which could drop late-arriving files.
    return spark.readStream.option("maxFileAge", "36500d").option(
        "maxBytesPerTrigger", batch_bytes
    )


def stream_table(
    spark: SparkSession, directory: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table's files as a stream with its declared schema."""
    reader = file_stream(spark, batch_bytes).schema(TABLES[name])
    # The file source requires a literal path to be a directory, but a glob pattern can also match a single file.
    escaped_dir = re.sub(r"([\\{}\[\]*?])", r"\\\1", str(directory))
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))
