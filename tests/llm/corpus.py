"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ba", "ko", "mi", "ru", "te", "ña", "sol", "vin", "Da", "zé"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id_key text_key key home hot node root block data start end origin result spans found words position shingle "
    "stride owner matches order number row content document _key _slice pool score turn weight"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def create_documents(
    spark: SparkSession,
    records: Iterable[tuple],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Create a three-partition DataFrame of ids and texts, with extra columns to test for name collisions."""
    records = list(records)
    ids = pa.array([row[0] for row in records], pa.int64())
    texts = pa.array([row[1] for row in records], pa.string())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({id_col: ids, text_col: texts})).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ]
    )
