"""The ledger database: typed tables with constraints enforced on every load, and the standard reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cashtide.jobs.controls import control_totals
from cashtide.operators.alerts import negative_flow_days
from cashtide.operators.counterparties import top_counterparties
from cashtide.operators.deliveries import (
    validate_movement_lines,
    validate_product_lines,
    classify_files,
)
from cashtide.operators.flows import DAILY_KEYS, FLOW_MEASURES, daily_net_flow
from cashtide.operators.liquidity import liquidity_position
from cashtide.operators.postings import classify_postings
from cashtide.operators.products import (
    product_inflow_ticket,
    product_totals,
    weekly_product_flow,
)
from cashtide.scaling.joins import join_lookup
from cashtide.scaling.scratch import checkpoint_frame, scratch_scope, staged
from cashtide.schemas import MOVEMENT_COLUMNS, MOVEMENTS, PRODUCTS
from cashtide.sources.csv_files import read_lines
from cashtide.sources.csv_records import LINE_KEY, joined_lines
from cashtide.sources.metastore import register_tables
from cashtide.sources.publishing import TableFolder, Version

log = logging.getLogger(__name__)

# Standard reports, mapped to the column summed for their control total.
REPORTS = {
    "daily_net_flow": "net_flow",
    "liquidity_position": "balance",
    "product_inflow_ticket": "inflow_ticket",
    "top_counterparties": "volume",
    "weekly_product_flow": "net_flow",
    "negative_flow_days": "net_flow",
}


class ConstraintError(ValueError):
    """Raised when a product load fails validation. No rows are written."""


class LedgerDatabase:
    """A folder holding the ``movements`` and ``products`` tables, with their load logs and reports.

    Each method atomically publishes at most one new version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = TableFolder(spark, path)

    def create_tables(
        self, movements_path: str | None = None, products_path: str | None = None
    ) -> None:
        """Create both tables if they do not exist.

        Each table can be initialized from a Parquet path whose data already meets the constraints. Those files
        are read in place and never copied or modified. Appended movements are sorted by date, so date range
        queries can skip unrelated data.
        """
        if not self.folder.latest():
            with self.folder.publish() as draft:
                draft.declare("products", PRODUCTS, adopt=products_path)
                draft.declare(
                    "movements",
                    MOVEMENTS,
                    adopt=movements_path,
                    sorted_by=("value_date", "movement_id"),
                )

    def load_products(self, lines: DataFrame) -> None:
        """Append all product files atomically, mapping columns by position. Existing rows are skipped."""
        with scratch_scope():
            validated = staged(validate_product_lines(lines).filter("NOT is_header"))
            if (
                invalid_row := validated.filter("fault IS NOT NULL")
                .orderBy(*LINE_KEY)
                .first()
            ):
                raise ConstraintError(
                    f"{invalid_row.file_id}, line {invalid_row.line_no}, {invalid_row.fault}"
                )
            with self.folder.publish() as draft:
                existing = draft.read("products")
                new_products = validated.select(*PRODUCTS.names).join(
                    existing, PRODUCTS.names, "left_anti"
                )
                if (
                    duplicate := new_products.union(existing)
                    .groupBy("product_id")
                    .count()
                    .filter("count > 1")
                    .first()
                ):
                    raise ConstraintError(
                        f"product {duplicate.product_id} would be listed twice"
                    )
                draft.append("products", new_products)

    def load_movements(self, lines: DataFrame) -> DataFrame:
        """Append each ledger file atomically, mapping columns by position, and return the load status per file.

        The statuses are also appended to ``load_log``. A redelivered file is rejected for duplicate ids.
        """
        with scratch_scope(), self.folder.publish() as draft:
            validated = staged(validate_movement_lines(lines, draft.read("products")))
            file_statuses = checkpoint_frame(
                classify_files(validated, draft.read("movements"))
            )
            accepted_files = file_statuses.filter("status = 'loaded'").select("file_id")
            accepted_rows = join_lookup(
                validated.filter("NOT is_header"),
                accepted_files,
                ["file_id"],
                "left_semi",
            )
            log_entries = file_statuses.withColumns(
                {"file_id": col("file_id").cast("string"), "load": lit(draft.name)}
            )
            draft.write_all(
                append={
                    "movements": accepted_rows.select(*MOVEMENT_COLUMNS),
                    "load_log": log_entries,
                }
            )
        return file_statuses

    def merge_feed(self, feed: DataFrame) -> DataFrame:
        """Insert valid postings with new ids and return the deduplicated feed with an ``outcome`` column.

        Existing rows are never updated. Conflicting and invalid postings are appended to ``quarantine`` without
        duplicates. The outcomes are saved in the ``last_merge`` table.
        """
        with scratch_scope(), self.folder.publish() as draft:
            # Deduplicate by id so the primary key holds even if the feed contains conflicting duplicates.
            postings = staged(feed.dropDuplicates(["movement_id"]))
            draft.replace(
                "last_merge",
                classify_postings(
                    postings, draft.read("movements"), draft.read("products")
                ),
            )
            outcomes = draft.read("last_merge")
            draft.declare("quarantine", outcomes.schema)
            rejected = outcomes.filter("outcome IN ('conflict', 'invalid')").subtract(
                draft.read("quarantine")
            )
            inserted = outcomes.filter("outcome = 'inserted'").select(*MOVEMENT_COLUMNS)
            draft.write_all(append={"movements": inserted, "quarantine": rejected})
        return outcomes

    def refresh_reports(self) -> Version:
        """Compute all standard reports from one ledger snapshot and replace their tables atomically."""
        with self.folder.publish() as draft:
            draft.write_all(
                build_standard_reports(draft.read("movements"), draft.read("products"))
            )
        return draft


def build_standard_reports(
    movements: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Build the six standard reports. All but the counterparty ranking share a single ledger scan."""
    totals = checkpoint_frame(
        product_totals(
            movements,
            products,
            DAILY_KEYS,
            [*FLOW_MEASURES, "n_rows"],
            keep_unnamed=True,
        )
    )
    return {
        "daily_net_flow": daily_net_flow(totals),
        "liquidity_position": liquidity_position(totals),
        "product_inflow_ticket": product_inflow_ticket(totals),
        "top_counterparties": top_counterparties(movements),
        "weekly_product_flow": weekly_product_flow(totals),
        "negative_flow_days": negative_flow_days(totals),
    }


def compute_report_totals(version: Version) -> DataFrame:
    """Read each standard report back and return its row count and control total."""
    return control_totals(version, REPORTS, "report")


def run_database_reports(
    spark: SparkSession,
    ledger_csv: str,
    database_path: str,
    products_csv: str | None = None,
    register_as: str | None = None,
    *,
    multiline: bool = False,
) -> Version:
    """Create the tables if needed, load the products and then the ledger files, and publish the reports.

    With ``register_as``, the tables are also registered in that SQL database. With ``multiline`` (see
    :func:`read_lines`), the ``joined_lines`` table records the number of continuation lines in each ledger file.
    """
    database = LedgerDatabase(spark, database_path)
    database.create_tables()
    with scratch_scope():
        if products_csv:
            database.load_products(read_lines(spark, products_csv, multiline=multiline))
        lines = read_lines(spark, ledger_csv, multiline=multiline)
        file_statuses = database.load_movements(lines)
        log.info(
            "%d of %d files loaded",
            *file_statuses.selectExpr(
                "count_if(status = 'loaded')", "count(*)"
            ).first(),
        )
        if multiline:
            with database.folder.publish() as draft:
                draft.replace(
                    "joined_lines",
                    lines.groupBy("file_id").agg(
                        F.sum(joined_lines()).alias("n_joined")
                    ),
                )
            log.info(
                "%d lines joined",
                draft.read("joined_lines").agg(F.sum("n_joined")).first()[0] or 0,
            )
        version = database.refresh_reports()
    if register_as:
        register_tables(version, register_as)
    return version
