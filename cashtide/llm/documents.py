"""Document schema and join key helpers shared by the operators.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable and IDs may be duplicated, so
results are joined on the composite ``KEY``: the ID (with nulls sorted last) and a hash of the text. Rows with the
same key are treated as the same document and get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from cashtide.scaling.joins import broadcast_if_small

KEY = ("id_key", "text_key")
KEY_SCHEMA = "id_key long, text_key long"
NULL_ID_SENTINEL = 2**63 - 1


def id_key(column: str = "doc_id") -> Column:
    """Cast an ID column to long, replacing nulls with ``NULL_ID_SENTINEL``."""
    return coalesce(col(column).cast("long"), lit(NULL_ID_SENTINEL))


def select_keyed_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``KEY``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        id_key().alias("id_key"),
        xxhash64("text").alias("text_key"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(docs_df: DataFrame, results_df: DataFrame) -> tuple[DataFrame, str]:
    """Left join results to documents as a struct column, and return the DataFrame and that column's name.

    ``results_df`` must have at most one row per ``KEY``; unmatched documents get null. Intended for sparse results:
    if they are small enough to broadcast, no text is shuffled.
    """
    result_col = get_unused_column_name(docs_df, "result")
    join_condition = (id_key() == col(result_col)["id_key"]) & (
        xxhash64("text") == col(result_col)["text_key"]
    )
    return (
        docs_df.join(
            broadcast_if_small(results_df.select(struct("*").alias(result_col))),
            join_condition,
            "left",
        ),
        result_col,
    )


def select_one_row_per_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document per ``KEY`` in ``keys_df``. Duplicates are dropped before the single shuffle of the text."""
    key_cols = [get_unused_column_name(docs_df, name) for name in KEY]
    deduplicated_df = docs_df.withColumns(
        dict(zip(key_cols, (id_key(), xxhash64("text"))))
    ).dropDuplicates(key_cols)
    return deduplicated_df.join(
        keys_df.select(*KEY).toDF(*key_cols), key_cols, "left_semi"
    ).drop(*key_cols)
