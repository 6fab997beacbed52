"""Append incoming ledger CSV files to a raw table, ingesting each file atomically and exactly once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cashtide.jobs.intake import ingest_lines
from cashtide.scaling.joins import join_lookup
from cashtide.scaling.scratch import stage_with_totals
from cashtide.sources.csv_files import number_lines, stream_text_files
from cashtide.sources.csv_records import LINE_KEY, first_line_keys
from cashtide.sources.publishing import Draft
from cashtide.sources.tables import BATCH_BYTES, read_table, stream_table
from cashtide.streaming.runner import LiveTables

log = logging.getLogger(__name__)


def ingest_csv_folder(
    spark: SparkSession, landing_dir: str, *, multiline: bool = False
) -> LiveTables:
    """Ingest files from ``landing_dir`` into ``raw_records``, ``set_aside_lines`` and ``files`` (per-file counts)."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        _append_batch(number_lines(batch_df, multiline=multiline), draft)

    return LiveTables(stream_text_files(spark, landing_dir), process_batch, "append")


def ingest_line_table(
    spark: SparkSession, directory: str, batch_bytes: int = BATCH_BYTES
) -> LiveTables:
    """Ingest the ``movement_lines`` table like :func:`ingest_csv_folder`, in micro-batches of about ``batch_bytes``.

    A CSV file's lines can span several of the table's Parquet files. The batch containing its first line reads all
    of its lines, so they must have been added to the table together.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        batch_keys, bounds = stage_with_totals(
            first_line_keys(batch_df), low=F.min("file_id"), high=F.max("file_id")
        )
        lines = read_table(spark, directory, "movement_lines").filter(
            col("file_id").between(bounds["low"], bounds["high"])
        )
        new_file_ids = (
            first_line_keys(lines).join(batch_keys, list(LINE_KEY)).select("file_id")
        )
        _append_batch(join_lookup(lines, new_file_ids, ["file_id"], "left_semi"), draft)

    return LiveTables(
        stream_table(spark, directory, "movement_lines", batch_bytes).select(*LINE_KEY),
        process_batch,
        "append",
    )


def _append_batch(lines: DataFrame, draft: Draft) -> None:
    result = ingest_lines(lines)
    draft.write_all(append=result.ledger_tables())
    log.info(
        "%d rows taken in; %d lines set aside, %d joined",
        result.n_records,
        result.n_set_aside,
        result.n_joined,
    )
