"""Daily treasury report job: publishes six tables to a directory named after the run date."""

import datetime
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cashtide.conventions import PRODUCT_HEADERS
from cashtide.jobs.cleaning import record_row_counts
from cashtide.jobs.controls import control_totals
from cashtide.jobs.intake import IngestResult, ingest_lines
from cashtide.operators.alerts import alerts_or_placeholder, liquidity_alerts
from cashtide.operators.cleaning import INGEST_ORDER, clean_movements, clean_products
from cashtide.operators.counterparties import counterparty_report
from cashtide.operators.filters import movement_detail
from cashtide.operators.flows import (
    ACTIVITY_MEASURES,
    DAILY_KEYS,
    aggregate_flows,
    monthly_summary,
)
from cashtide.operators.liquidity import daily_report
from cashtide.operators.products import product_summary
from cashtide.operators.summary import executive_summary, format_summary
from cashtide.scaling.parallel import run_concurrently
from cashtide.scaling.scratch import scratch_scope, staged
from cashtide.scaling.sizes import coalesce_by_size
from cashtide.sources.csv_files import read_lines, write_csv
from cashtide.sources.csv_records import LINE_KEY, select_valid_records, set_aside_lines
from cashtide.sources.filesystem import FileSystem
from cashtide.sources.metastore import register_tables
from cashtide.sources.publishing import TableFolder, Version

# Maps each report sheet to the column summed for its control total.
SHEETS = {
    "daily_flow": "net_flow",
    "monthly_summary": "net_flow",
    "by_product": "inflow",
    "top_counterparties": "volume",
    "liquidity_alerts": "net_flow",
    "detail": "amount",
}
# Unique key of each sheet: an item column and, where applicable, the currency.
SHEET_KEYS = {
    "daily_flow": ("value_date", "currency"),
    "monthly_summary": ("month", "currency"),
    "by_product": ("product_name", "currency"),
    "top_counterparties": ("counterparty", "NULL"),
    "liquidity_alerts": ("value_date", "NULL"),
    "detail": ("movement_id", "NULL"),
}


def run_report(
    spark: SparkSession,
    ledger_csv: str,
    products_csv: str,
    output: str,
    run_date: datetime.date,
    *,
    multiline: bool = False,
    **options: Any,
) -> Version:
    """Read both CSV inputs by header name, clean them, publish the report and print its summary.

    Malformed lines from either input are quarantined and published alongside the sheets. ``multiline`` is passed to
    :func:`read_lines`, and ``options`` to :meth:`ReportArchive.publish`.
    """
    # Fail fast on a missing path before reading either input.
    for path in (ledger_csv, products_csv):
        FileSystem(spark, path).require(path)
    with scratch_scope():
        ledger_ingest, products_ingest = run_concurrently(
            spark,
            lambda: ingest_lines(read_lines(spark, ledger_csv, multiline=multiline)),
            lambda: ingest_lines(
                read_lines(spark, products_csv, multiline=multiline), PRODUCT_HEADERS
            ),
        )
        products = clean_products(
            select_valid_records(products_ingest.parsed), LINE_KEY
        )
        return _publish_and_print_report(
            ledger_ingest, products, output, run_date, products_ingest, **options
        )


def run_report_from_lines(
    lines_df: DataFrame,
    products: DataFrame,
    output: str,
    run_date: datetime.date,
    **options: Any,
) -> Version:
    """Like :func:`run_report`, but takes a DataFrame of ledger lines and already cleaned ``products``."""
    with scratch_scope():
        return _publish_and_print_report(
            ingest_lines(lines_df), products, output, run_date, **options
        )


def _publish_and_print_report(
    ledger_ingest: IngestResult,
    products: DataFrame,
    output: str,
    run_date: datetime.date,
    products_ingest: IngestResult | None = None,
    **options: Any,
) -> Version:
    """Publish and print the report, including counts and quarantined lines from ``products_ingest`` if given."""
    archive = ReportArchive(products.sparkSession, output)
    tables = ledger_ingest.ledger_tables()
    raw_df = tables.pop("raw_records")
    if products_ingest:
        tables["set_aside_product_lines"] = set_aside_lines(products_ingest.parsed)
    report = archive.publish(
        run_date,
        raw_df,
        products,
        LINE_KEY,
        attachments=tables,
        n_raw=ledger_ingest.n_records,
        **options,
    )
    print(f"Treasury report of {run_date}")
    print(
        f"{ledger_ingest.n_records:,} rows loaded, {report.notes['rows_removed']:,} removed; {_format_line_counts(ledger_ingest)}"
    )
    if products_ingest:
        print(
            f"{products_ingest.n_records:,} products loaded; {_format_line_counts(products_ingest)}"
        )
    print(report.notes["summary"])
    print(f"Published in {report.path}")
    for path in archive.folder(run_date).superseded():
        print(f"Superseded: {path}")
    return report


def build_reports(ledger_df: DataFrame) -> dict[str, DataFrame]:
    """Build the five derived sheets and the ``executive_summary`` from a cleaned ledger.

    The ledger is scanned twice: once for counterparties, and once for a small aggregate that feeds all other outputs.
    """
    totals_df = coalesce_by_size(
        staged(
            aggregate_flows(
                ledger_df,
                [*DAILY_KEYS, "product_name"],
                [*ACTIVITY_MEASURES, "volume", "n_rows"],
            )
        )
    )
    return {
        "daily_flow": daily_report(totals_df),
        "monthly_summary": monthly_summary(totals_df),
        "by_product": product_summary(totals_df),
        "top_counterparties": counterparty_report(ledger_df),
        "liquidity_alerts": alerts_or_placeholder(liquidity_alerts(totals_df)),
        "executive_summary": executive_summary(totals_df),
    }


def diff_reports(before: Version, after: Version) -> DataFrame:
    """Return the ``added``, ``changed`` and ``removed`` rows of each sheet, with their old and new measure values."""

    def read_keyed_sheet(report: Version, sheet: str, side: str) -> DataFrame:
        item_col, currency_col = SHEET_KEYS[sheet]
        key_expr = f"struct(string({item_col}) AS item, string({currency_col}) AS currency) AS key"
        return report.read(sheet).selectExpr(key_expr, f"struct(*) AS {side}")

    sheet_diffs = [
        read_keyed_sheet(before, sheet, "old")
        .join(read_keyed_sheet(after, sheet, "new"), "key", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            f"'{sheet}' AS sheet",
            "key.*",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS row_change",
            *[
                f"CAST({side}.{measure_col} AS DECIMAL(38, 2)) AS {side}_figure"
                for side in ("old", "new")
            ],
        )
        for sheet, measure_col in SHEETS.items()
    ]
    return reduce(DataFrame.union, sheet_diffs)


def get_report_database_name(name: str, run_date: datetime.date) -> str:
    """Return the name of the SQL database holding the sheets of a report registered as ``name``."""
    return f"{name}_{run_date:%Y%m%d}"


class ReportArchive:
    """Stores published reports in one directory per run date. A rerun overwrites only that date's report."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._folders: dict[datetime.date, TableFolder] = {}

    def folder(self, run_date: datetime.date) -> TableFolder:
        """Return the :class:`TableFolder` for ``run_date``."""
        if run_date not in self._folders:
            self._folders[run_date] = TableFolder(
                self.spark, f"{self.path}/{run_date.isoformat()}", keep=1
            )
        return self._folders[run_date]

    def publish(
        self,
        run_date: datetime.date,
        raw_df: DataFrame,
        products: DataFrame,
        order_by: Sequence[str] = INGEST_ORDER,
        *,
        strict: bool = False,
        csv: bool = False,
        changes: bool = False,
        register_as: str | None = None,
        attachments: Mapping[str, DataFrame] | None = None,
        n_raw: int | None = None,
    ) -> Version:
        """Clean ``raw_df`` and publish all sheets and the ``attachments`` tables as a single version.

        The detail sheet is written first and the others are derived from it, so cleaning runs only once.

        With ``strict``, an unparseable date fails the run before anything is written. With ``csv``, each sheet is
        also exported as CSV for use in spreadsheets. With ``changes``, a table of that name holds the diff against
        the version being replaced, if any. With ``register_as``, the tables are registered under stable names in the
        database named by :func:`get_report_database_name`. Pass ``n_raw``, if known, to avoid counting ``raw_df``.
        """
        ledger_df = clean_movements(raw_df, products, order_by, strict=strict)
        folder = self.folder(run_date)
        # Sort by date within each file so that date filters can skip most pages.
        sorted_df = movement_detail(ledger_df).sortWithinPartitions("value_date")
        with scratch_scope(), folder.publish(fresh=True) as draft:
            draft.write_all({"detail": sorted_df, **(attachments or {})})
            detail_df = draft.read("detail")
            sheets = build_reports(detail_df)
            summary_df = sheets.pop("executive_summary")
            run_concurrently(
                self.spark,
                lambda: draft.write_all(sheets),
                lambda: draft.notes.update(summary=format_summary(summary_df)),
                lambda: record_row_counts(
                    draft,
                    raw_df.count() if n_raw is None else n_raw,
                    coalesce_by_size(detail_df).count(),
                ),
            )
            if changes:
                draft.replace("changes", diff_reports(folder.latest() or draft, draft))
            if csv:
                for sheet, sheet_df in {**sheets, "detail": detail_df}.items():
                    write_csv(sheet_df, f"{draft.path}/csv/{sheet}")
        if register_as:
            register_tables(draft, get_report_database_name(register_as, run_date))
        return draft

    def reports(self) -> dict[datetime.date, Version]:
        """Return the published report for each run date, skipping dates with no completed run."""
        names = FileSystem(self.spark, self.path).list_names(self.path)
        dates = [
            datetime.date.fromisoformat(name)
            for name in names
            if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
        ]
        return {
            run_date: report
            for run_date in dates
            if (report := self.folder(run_date).latest())
        }

    def control_totals(self) -> DataFrame:
        """Compute the row count and control total per run date and sheet from the published files."""
        totals = [
            compute_sheet_totals(report).select(lit(run_date).alias("run_date"), "*")
            for run_date, report in self.reports().items()
        ]
        if not totals:
            raise FileNotFoundError(f"no report has been published in {self.path}")
        return reduce(DataFrame.union, totals)


def compute_sheet_totals(report: Version) -> DataFrame:
    """Compute the row count and control total for each sheet of ``report`` from the published files."""
    return control_totals(report, SHEETS, "sheet")


def _format_line_counts(ingest_result: IngestResult) -> str:
    return f"{ingest_result.n_set_aside:,} lines set aside, {ingest_result.n_joined:,} joined to the line before"
