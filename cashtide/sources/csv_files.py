"""Read and write CSV files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from cashtide.conventions import MOVEMENT_HEADERS, PRODUCT_HEADERS
from cashtide.scaling.joins import join_lookup
from cashtide.scaling.scratch import staged
from cashtide.scaling.sizes import shuffle_partitions
from cashtide.sources.csv_records import parse_by_header, select_valid_records
from cashtide.sources.filesystem import FileSystem
from cashtide.sources.line_breaks import join_multiline_records
from cashtide.sources.tables import file_stream

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # The default is the NUL character, which would drop NULs from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark pads part numbers to five digits, so file names sort in row order only up to this many files.
MAX_ORDERED_FILES = 100_000


def read_movements_csv(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read valid records from a ledger CSV file or directory as string columns mapped by header name."""
    return select_valid_records(
        parse_by_header(read_lines(spark, path, multiline=multiline), MOVEMENT_HEADERS)
    )


def read_products_csv(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read valid records from a product CSV file or directory as string columns mapped by header name."""
    return select_valid_records(
        parse_by_header(read_lines(spark, path, multiline=multiline), PRODUCT_HEADERS)
    )


def read_lines(spark: SparkSession, path: str, *, multiline: bool = False) -> DataFrame:
    """Read CSV files as a DataFrame of lines. ``file_id`` is the file path, so file names determine delivery order.

    Each line is a separate record unless ``multiline`` allows line breaks in quoted fields, which exports can contain.
    Enable it only for trusted files: two stray quotes merge all the lines between them into one record.
    """
    FileSystem(spark, path).require(path)
    return number_lines(
        _with_file_metadata(spark.read.text(path, lineSep="\n")), multiline=multiline
    )


def stream_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the files arriving in ``directory``. Micro-batches hold whole files, as :func:`number_lines` requires."""
    return _with_file_metadata(file_stream(spark).text(directory, lineSep="\n"))


def number_lines(text_df: DataFrame, *, multiline: bool = False) -> DataFrame:
    """Number each file's freshly scanned lines from 1 and flag the first as ``is_header``, without shuffling the text.

    A task reads a split's lines in order, so a line number is the position within the split plus the line count of
    the file's earlier splits. Positions are materialized once so that a task retry cannot change them.
    """
    indexed = staged(text_df.withColumn("place", monotonically_increasing_id()))
    running_count = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    split_offsets = (
        indexed.groupBy("file_id", "split")
        .agg(count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .select("file_id", "split", (running_count - col("last_place")).alias("shift"))
    )
    with_offsets = join_lookup(indexed, split_offsets, ["file_id", "split"])
    lines = with_offsets.selectExpr(
        "file_id", "place + shift AS line_no", "value AS line_text"
    )
    if multiline:
        lines = join_multiline_records(lines)
    strip_cr_sql = "IF(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"
    return lines.withColumns(
        {"line_text": expr(strip_cr_sql), "is_header": col("line_no") == 1}
    )


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    headers: Mapping[str, str] | None = None,
) -> None:
    """Write CSV files with headers to a new directory, sorted by ``order_by`` when read in file name order.

    ``headers`` maps each header to its column; if omitted, all columns are written under their own names.
    """
    if order_by:
        if shuffle_partitions(df) > MAX_ORDERED_FILES:
            df = df.repartitionByRange(
                MAX_ORDERED_FILES, *order_by
            ).sortWithinPartitions(*order_by)
        else:
            df = df.orderBy(*order_by)
    if headers:
        df = df.select(*headers.values()).toDF(*headers)
    df.write.options(**DIALECT, emptyValue="").csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output by column position, failing on any value that doesn't match ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_id", "_metadata.file_block_start AS split", "value"
    )
