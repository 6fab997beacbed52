"""Tables updated incrementally from a stream of raw export rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit, min_by, struct

from cashtide.operators.cleaning import (
    to_ledger_rows,
    clean_products,
    drop_incomplete,
    cast_columns,
)
from cashtide.operators.review import arrival_quality
from cashtide.scaling.scratch import staged
from cashtide.schemas import MOVEMENT_COLUMNS
from cashtide.sources.publishing import Draft
from cashtide.streaming.runner import LiveTables

_CURRENT_ENTRIES_SQL = """
    SELECT * EXCEPT (entered_in) FROM {entries} entry
    ANTI JOIN (SELECT movement_id, max(corrected_in) AS corrected_in FROM {corrections} GROUP BY 1) correction
    ON entry.movement_id <=> correction.movement_id AND entered_in < corrected_in"""


def live_clean_ledger(raw: DataFrame, raw_products: DataFrame) -> LiveTables:
    """Maintain ``ledger``, which after each micro-batch matches the result of batch cleaning all rows so far.

    The state holds the record with the lowest ``ingest_order`` per ID. Each batch appends its valid deduplicated
    records to ``entries``. When a record, valid or not, supersedes one from an earlier batch, its ID is appended to
    ``corrections``, so no batch has to scan or rewrite the ledger. ``ledger`` is a view of the non-superseded entries.
    """
    products = clean_products(raw_products)
    record = struct("ingest_order", "batch_time", *MOVEMENT_COLUMNS[1:])
    earliest_record = min_by(record, struct("ingest_order", "batch_time"))
    deduplicated = (
        cast_columns(raw)
        .withColumn("batch_time", current_timestamp())
        .groupBy("movement_id")
        .agg(
            earliest_record.alias("copy"),
            expr("min(batch_time) < max(batch_time) AS seen_before"),
        )
        .filter(col("copy.batch_time") == current_timestamp())
        .select("movement_id", "copy.*", "seen_before")
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        records = staged(batch_df)
        valid_records = to_ledger_rows(
            drop_incomplete(records).select(*MOVEMENT_COLUMNS), products
        )
        entries = valid_records.withColumn("entered_in", lit(draft.number))
        corrections = records.filter("seen_before").select(
            "movement_id", lit(draft.number).alias("corrected_in")
        )
        draft.write_all(append={"entries": entries, "corrections": corrections})
        draft.declare_view("ledger", valid_records.schema, _CURRENT_ENTRIES_SQL)

    return LiveTables(deduplicated, process_batch)


def live_quality_monitor(raw: DataFrame) -> LiveTables:
    """Maintain ``daily_quality``: counts of incomplete, mislabelled, misdated and late rows per arrival date."""
    return LiveTables(
        arrival_quality(raw),
        lambda df, draft: draft.replace("daily_quality", df),
        "complete",
    )
