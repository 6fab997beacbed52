"""Clean a raw, all-string export into the ledger and audit the rejected rows.

Deduplication runs before validation: if the first row for an id is invalid, the id is dropped even if a later
duplicate is valid. Null and unparseable ids are treated as one id. ``order_by`` lists the columns defining row order.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from cashtide.functions.money import signed_amount
from cashtide.functions.parsing import ISO_DATE, parse_amount, parse_date, parse_id
from cashtide.functions.text import clean_currency, clean_direction
from cashtide.operators.catalog import enrich_with_product
from cashtide.scaling.joins import join_lookup
from cashtide.schemas import MOVEMENT_COLUMNS

INGEST_ORDER = ("ingest_order",)
ESSENTIAL_COLUMNS = ("value_date", "amount", "direction", "currency")
# Reasons for rejecting a deduplicated row, in validation order; :func:`rejection_reason_code` numbers them from 1.
REJECTION_REASONS = ("incomplete", "bad_date", "bad_amount")


class UnreadableDateError(ValueError):
    """Raised in strict mode when a date cannot be parsed."""


def clean_movements(
    raw: DataFrame,
    products: DataFrame | None = None,
    order_by: Sequence[str] = INGEST_ORDER,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return one typed, normalised and signed row per movement, with the product name if ``products`` is given.

    Rows with an unparseable amount or date are dropped. With ``strict``, an unparseable date in a complete row
    retained by deduplication eagerly raises :class:`UnreadableDateError` instead.
    """
    # Deduplication requires a shuffle, so only run the strict check if the export has an unparseable date.
    if strict and not raw.filter(_has_unparseable_date()).isEmpty():
        parse_dates(
            drop_incomplete(dedup_movements(raw, order_by)).select(
                *order_by, "value_date"
            )
        )
    deduplicated = keep_first_per_key(
        cast_columns(raw), "movement_id", order_by
    ).select(*MOVEMENT_COLUMNS)
    return to_ledger_rows(drop_incomplete(deduplicated), products)


def clean_products(raw: DataFrame, order_by: Sequence[str] = INGEST_ORDER) -> DataFrame:
    """Keep the first name for each valid product id, so joins on a duplicate id cannot double-count amounts."""
    valid = raw.withColumn("product_id", parse_id("product_id")).filter(
        "product_id IS NOT NULL"
    )
    return keep_first_per_key(valid, "product_id", order_by).select(
        "product_id", "product_name"
    )


def cast_columns(raw: DataFrame) -> DataFrame:
    """Parse the id, date and amount columns; unparseable values become null."""
    parsers = {
        "movement_id": parse_id,
        "value_date": parse_date,
        "product_id": parse_id,
        "amount": parse_amount,
    }
    return raw.withColumns({name: parser(name) for name, parser in parsers.items()})


def to_ledger_rows(typed: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Normalise direction and currency, then add the signed amount and, if ``products`` is given, the product name."""
    normalized = normalize_currency(normalize_direction(typed))
    return with_signed_amount(
        normalized if products is None else enrich_with_product(normalized, products)
    )


def keep_first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key. Each task keeps one row per key before the shuffle, which avoids skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def dedup_movements(
    raw: DataFrame, order_by: Sequence[str] = INGEST_ORDER
) -> DataFrame:
    """Deduplicate by numeric id, keeping the first row with its raw values unchanged."""
    return keep_first_per_key(
        raw.withColumn("_id", parse_id("movement_id")), "_id", order_by
    ).drop("_id")


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop rows with a null date, amount, direction or currency. Blank strings are not treated as missing."""
    return raw.filter(~is_incomplete())


def coerce_amount(raw: DataFrame) -> DataFrame:
    """Cast the amount to ``decimal(15,2)``, dropping rows where the cast fails."""
    return raw.withColumn("amount", parse_amount("amount")).filter("amount IS NOT NULL")


def parse_dates(
    raw: DataFrame, fmt: str = ISO_DATE, on_error: Literal["raise", "drop"] = "raise"
) -> DataFrame:
    """Parse ``value_date``, preserving nulls. On an unparseable date, raise eagerly or drop the row."""
    if on_error not in ("raise", "drop"):
        raise ValueError(f"on_error must be 'raise' or 'drop', not {on_error!r}")
    is_unparseable = _has_unparseable_date(fmt)
    # A throwing cast is not enough: Spark optimises it away when a later step drops the row or the column.
    if on_error == "raise" and (invalid_row := raw.filter(is_unparseable).first()):
        raise UnreadableDateError(f"unreadable date in {invalid_row.asDict()}")
    return raw.filter(~is_unparseable).withColumn(
        "value_date", parse_date("value_date", fmt)
    )


def normalize_direction(raw: DataFrame) -> DataFrame:
    """Lower-case and trim the direction; unknown and empty values are preserved."""
    return raw.withColumn("direction", clean_direction(col("direction")))


def normalize_currency(raw: DataFrame) -> DataFrame:
    """Upper-case and trim the currency; unknown and empty values are preserved."""
    return raw.withColumn("currency", clean_currency(col("currency")))


def with_signed_amount(movements: DataFrame) -> DataFrame:
    """Add ``signed_amount``: the amount, negated unless the movement is an inflow."""
    return movements.withColumn("signed_amount", signed_amount())


def is_incomplete() -> Column:
    """Return a predicate that is true if any of the ``ESSENTIAL_COLUMNS`` is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in ESSENTIAL_COLUMNS))


def rejection_reason_code() -> Column:
    """Return 0 for a valid raw row, otherwise the 1-based index of its first failed check in ``REJECTION_REASONS``."""
    return (
        when(is_incomplete(), 1)
        .when(isnull(parse_date("value_date")), 2)
        .when(isnull(parse_amount("amount")), 3)
        .otherwise(0)
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return a single row with counts of the raw rows loaded, removed (by reason) and kept."""
    id_stats = raw.groupBy(parse_id("movement_id").alias("id")).agg(
        count("*").alias("copies"),
        min_by(rejection_reason_code(), "ingest_order").alias("fault"),
    )
    loaded_expr = "coalesce(sum(copies), 0)"
    kept_expr = "count_if(fault = 0)"
    return id_stats.selectExpr(
        f"{loaded_expr} AS rows_loaded",
        f"{loaded_expr} - count(*) AS n_duplicate",
        *[
            f"count_if(fault = {code}) AS n_{reason}"
            for code, reason in enumerate(REJECTION_REASONS, start=1)
        ],
        f"{loaded_expr} - {kept_expr} AS rows_removed",
        f"{kept_expr} AS rows_kept",
    )


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return ``(id, first_ingest_order)`` for each duplicated numeric id, including null."""
    grouped = raw.groupBy(parse_id("movement_id").alias("id"))
    id_stats = grouped.agg(
        F.min("ingest_order").alias("first_ingest_order"), count("*").alias("copies")
    )
    return id_stats.filter("copies > 1").drop("copies")


def rejected_movements(raw: DataFrame) -> DataFrame:
    """Return the rows rejected by cleaning, with their raw values and the first applicable ``reason``."""
    df = raw.select(
        "ingest_order", *MOVEMENT_COLUMNS, parse_id("movement_id").alias("id")
    )
    df = join_lookup(
        df.withColumn("fault", rejection_reason_code()),
        find_duplicate_ids(raw),
        ["id"],
        "left",
        match_nulls=True,
    )
    is_duplicate = expr("ingest_order > first_ingest_order")
    reason = when(is_duplicate, "duplicate").otherwise(
        get(lit(list(REJECTION_REASONS)), col("fault") - 1)
    )
    return df.select("ingest_order", reason.alias("reason"), *MOVEMENT_COLUMNS).filter(
        "reason IS NOT NULL"
    )


def _has_unparseable_date(fmt: str = ISO_DATE) -> Column:
    return isnotnull("value_date") & isnull(parse_date("value_date", fmt))
