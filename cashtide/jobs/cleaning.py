"""Publish the cleaned ledger, the rejected rows and the merged product catalogue."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from cashtide.operators.catalog import merge_catalog, build_product_catalog
from cashtide.operators.cleaning import (
    clean_movements,
    clean_products,
    rejected_movements,
)
from cashtide.sources.publishing import Draft, TableFolder, Version

log = logging.getLogger(__name__)


def publish_clean_ledger(
    raw: DataFrame, raw_products: DataFrame, output: str, *, strict: bool = False
) -> Version:
    """Write the ``ledger`` table. With ``strict``, an unparseable date fails the job before anything is written."""
    ledger = clean_movements(raw, clean_products(raw_products), strict=strict)
    with TableFolder(raw.sparkSession, output).publish() as draft:
        draft.replace("ledger", ledger)
        record_row_counts(draft, loaded=raw.count(), kept=draft.read("ledger").count())
    return draft


def record_row_counts(draft: Draft, loaded: int, kept: int) -> None:
    """Log the loaded and removed row counts and record them in the version's ``notes``."""
    draft.notes.update(rows_loaded=loaded, rows_removed=loaded - kept)
    log.info("%d rows loaded, %d removed by cleaning", loaded, loaded - kept)
    if loaded and not kept:
        log.warning(
            "cleaning removed every row; check the input's headers and date format"
        )


def quarantine_rejected(raw: DataFrame, output: str) -> Version:
    """Write the raw rows dropped by cleaning to the ``rejected`` table, with their rejection reasons."""
    with TableFolder(raw.sparkSession, output).publish() as draft:
        draft.replace("rejected", rejected_movements(raw))
    return draft


def upsert_catalog(
    existing: DataFrame, incoming: DataFrame | Mapping[int, str], output: str
) -> Version:
    """Upsert a raw product export or an id-to-name mapping into ``existing`` and write the ``products`` table."""
    spark = existing.sparkSession
    updates = (
        build_product_catalog(spark, incoming)
        if isinstance(incoming, Mapping)
        else clean_products(incoming)
    )
    with TableFolder(spark, output).publish() as draft:
        draft.replace("products", merge_catalog(existing, updates))
    return draft
