"""Batch and streaming queries that clean the raw export."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.cleaning import (
    publish_clean_ledger,
    quarantine_rejected,
    upsert_catalog,
)
from cashtide.operators import cleaning
from cashtide.plans import sql
from cashtide.scaling.scratch import create_scratch_folder
from cashtide.sources.tables import read_table, read_tables, stream_table
from cashtide.streaming.raw_rows import live_clean_ledger


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean ledger: one typed, normalised row per movement, with its signed amount and product name."""
    raw_tables = read_tables(spark, folder, "raw_movements", "raw_products")
    return publish_clean_ledger(
        *raw_tables, create_scratch_folder(spark, "clean-ledger")
    ).read("ledger")


CLEAN_LEDGER_SQL = (
    f"SELECT *, {sql.NET} AS signed_amount FROM ({sql.enriched_clean_ledger()})"
)


def stream_clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean ledger incrementally from a stream of raw rows, which may arrive out of order."""
    streaming_job = live_clean_ledger(
        stream_table(spark, folder, "raw_movements"),
        read_table(spark, folder, "raw_products"),
    )
    return streaming_job.catch_up(create_scratch_folder(spark, "live-ledger")).read(
        "ledger"
    )


STREAM_CLEAN_LEDGER_SQL = CLEAN_LEDGER_SQL


def rejected_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw rows rejected during cleaning, with their rejection reason and original values."""
    raw = read_table(spark, folder, "raw_movements")
    return quarantine_rejected(raw, create_scratch_folder(spark, "quarantine")).read(
        "rejected"
    )


_REASONS = f"""
    SELECT ingest_order,
           CASE WHEN NOT ({sql.IS_FIRST_OCCURRENCE}) THEN 'duplicate' WHEN {sql.INCOMPLETE} THEN 'incomplete'
                WHEN {sql.parse_date("value_date")} IS NULL THEN 'bad_date'
                WHEN {sql.parse_amount("amount")} IS NULL THEN 'bad_amount' END AS reason,
           {sql.LEDGER_COLUMNS}
    FROM raw_movements"""

REJECTED_MOVEMENTS_SQL = f"SELECT * FROM ({_REASONS}) WHERE reason IS NOT NULL"


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows loaded, kept and removed, with a breakdown by rejection reason."""
    return cleaning.cleaning_audit(read_table(spark, folder, "raw_movements"))


CLEANING_AUDIT_SQL = f"""
    SELECT count(*) AS rows_loaded, count(*) FILTER (reason = 'duplicate') AS n_duplicate,
           count(*) FILTER (reason = 'incomplete') AS n_incomplete, count(*) FILTER (reason = 'bad_date') AS n_bad_date,
           count(*) FILTER (reason = 'bad_amount') AS n_bad_amount, count(reason) AS rows_removed,
           count(*) FILTER (reason IS NULL) AS rows_kept
    FROM ({_REASONS})"""


def product_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw product export into the stored catalogue: insert new ids, update names and keep ids unique."""
    product_tables = read_tables(spark, folder, "products", "raw_products")
    return upsert_catalog(
        *product_tables, create_scratch_folder(spark, "catalogue")
    ).read("products")


PRODUCT_CATALOG_UPSERT_SQL = f"""
    SELECT product_id, coalesce(e.product_name, p.product_name) AS product_name,
           CASE WHEN p.product_id IS NULL THEN 'inserted' WHEN e.product_name <> p.product_name THEN 'renamed'
                ELSE 'kept' END AS action
    FROM products p
    FULL JOIN (SELECT * FROM ({sql.CLEAN_PRODUCTS}) WHERE length(rtrim(product_name, ' ')) <= 50) e
         USING (product_id)"""
