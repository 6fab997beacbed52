"""Ledger filters and previews."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cashtide.schemas import MOVEMENT_COLUMNS


def filter_currency(df: DataFrame, currency: str) -> DataFrame:
    """Return the rows whose currency exactly matches ``currency``."""
    return df.filter(col("currency") == currency)


def slice_movements(
    movements: DataFrame,
    currencies: Sequence[str] | None = None,
    product_ids: Sequence[int] | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Return the movements matching all filters. Date bounds are inclusive; None or an empty list disables a filter."""
    if currencies:
        movements = movements.filter(col("currency").isin(*currencies))
    if product_ids:
        movements = movements.filter(col("product_id").isin(*product_ids))
    if start:
        movements = movements.filter(col("value_date") >= start)
    if end:
        movements = movements.filter(col("value_date") <= end)
    return movements


def earliest_movements(movements: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` movements ordered by date and id."""
    return movements.orderBy("value_date", "movement_id").limit(n)


def movement_detail(ledger: DataFrame) -> DataFrame:
    """Select the eight ledger columns and the product name from a clean ledger, dropping helper columns."""
    return ledger.select(*MOVEMENT_COLUMNS, "product_name")
