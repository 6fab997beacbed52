"""Queries that run each data preparation step in isolation, so its effect can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.conventions import ALERT_CURRENCY
from cashtide.operators import catalog, cleaning, filters
from cashtide.plans import sql
from cashtide.sources.tables import read_table, read_tables


def dedup_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the raw export by ID, keeping the first occurrence with its raw values unchanged."""
    return cleaning.dedup_movements(read_table(spark, folder, "raw_movements"))


DEDUP_MOVEMENTS_SQL = f"SELECT * FROM raw_movements QUALIFY {sql.IS_FIRST_OCCURRENCE}"


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw rows with a null date, amount, direction or currency."""
    return cleaning.drop_incomplete(read_table(spark, folder, "raw_movements"))


DROP_INCOMPLETE_SQL = f"SELECT * FROM raw_movements WHERE NOT {sql.INCOMPLETE}"


def coerce_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Cast raw amounts to decimal, dropping rows with a null or unparseable amount."""
    return cleaning.coerce_amount(read_table(spark, folder, "raw_movements"))


COERCE_AMOUNT_SQL = f"""
    SELECT * FROM (SELECT * REPLACE ({sql.parse_amount("amount")} AS amount) FROM raw_movements) WHERE amount IS NOT NULL"""


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw dates, dropping rows with an unparseable date but keeping those with a null date."""
    return cleaning.parse_dates(
        read_table(spark, folder, "raw_movements"), on_error="drop"
    )


PARSE_DATES_SQL = f"""
    SELECT * REPLACE ({sql.parse_date("r.value_date")} AS value_date) FROM raw_movements r
    WHERE r.value_date IS NULL OR {sql.parse_date("r.value_date")} IS NOT NULL"""


def normalize_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase and trim the directions in the raw export."""
    return cleaning.normalize_direction(read_table(spark, folder, "raw_movements"))


NORMALIZE_DIRECTION_SQL = f"SELECT * REPLACE ({sql.strip_whitespace('lower(direction)')} AS direction) FROM raw_movements"


def normalize_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Uppercase and trim the currencies in the raw export."""
    return cleaning.normalize_currency(read_table(spark, folder, "raw_movements"))


NORMALIZE_CURRENCY_SQL = f"SELECT * REPLACE ({sql.strip_whitespace('upper(currency)')} AS currency) FROM raw_movements"


def with_signed_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Add ``signed_amount``, the effect on the balance, to each stored movement."""
    return cleaning.with_signed_amount(read_table(spark, folder, "movements"))


WITH_SIGNED_AMOUNT_SQL = f"SELECT *, {sql.NET} AS signed_amount FROM movements"


def filter_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the stored movements to PEN."""
    return filters.filter_currency(
        read_table(spark, folder, "movements"), ALERT_CURRENCY
    )


FILTER_CURRENCY_SQL = "SELECT * FROM movements WHERE currency = 'PEN'"


def enrich_with_product(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join stored movements to products, adding the product name where there is a match."""
    return catalog.enrich_with_product(
        *read_tables(spark, folder, "movements", "products")
    )


ENRICH_WITH_PRODUCT_SQL = (
    "SELECT * FROM movements LEFT JOIN products USING (product_id)"
)


def join_known_products(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-join stored movements to product names, returning the rows included in the product reports."""
    return catalog.join_known_products(
        *read_tables(spark, folder, "movements", "products")
    )


JOIN_KNOWN_PRODUCTS_SQL = "SELECT * FROM movements JOIN products USING (product_id)"
