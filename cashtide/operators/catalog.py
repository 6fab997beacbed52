"""Build and update the product catalogue, and enrich movements with product names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from cashtide.functions.text import describe_movement
from cashtide.operators.constraints import is_too_long
from cashtide.scaling.joins import join_lookup
from cashtide.schemas import PRODUCTS


def build_product_catalog(
    spark: SparkSession, names_by_id: Mapping[int, str]
) -> DataFrame:
    """Build a catalogue DataFrame from a mapping of product id to name."""
    return spark.createDataFrame(list(names_by_id.items()), PRODUCTS)


def enrich_with_product(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name`` with a left join; rows with a null or unknown product id get a null name."""
    return join_lookup(movements, products, ["product_id"], "left")


def join_known_products(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name`` with an inner join, dropping rows with a null or unknown product id."""
    return join_lookup(movements, products, ["product_id"])


def fill_descriptions(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Generate default descriptions for movements where it is null. Blank strings are not treated as missing."""
    missing = movements.filter("description IS NULL").select(
        "movement_id", "product_id", "counterparty"
    )
    description = describe_movement("product_name", "counterparty").alias("description")
    return enrich_with_product(missing, products).select(
        "movement_id", "product_name", description
    )


def merge_catalog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert products into the catalogue; ``action`` is ``inserted``, ``renamed`` or ``kept``.

    Both inputs must have one row per id. Incoming names that are null or too long are ignored. No rows are deleted.
    """
    valid_updates = incoming.filter(~is_too_long("product_name")).selectExpr(
        "product_id", "product_name AS new_name"
    )
    action = expr(
        """
        CASE WHEN product_name IS NULL THEN 'inserted' WHEN new_name != product_name THEN 'renamed' ELSE 'kept' END"""
    )
    return existing.join(valid_updates, "product_id", "full").select(
        "product_id",
        coalesce("new_name", "product_name").alias("product_name"),
        action.alias("action"),
    )
