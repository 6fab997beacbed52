"""Queries that build the daily report from the raw exports, as individual sheets or end-to-end runs."""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.report import (
    SHEET_KEYS,
    ReportArchive,
    get_report_database_name,
    run_report_from_lines,
    compute_sheet_totals,
)
from cashtide.operators import (
    alerts,
    counterparties,
    filters,
    flows,
    liquidity,
    products,
    review,
    summary,
)
from cashtide.operators.cleaning import clean_movements, clean_products
from cashtide.plans import dashboard, ledger, loading, sql
from cashtide.plans.counterparties import COUNTERPARTY_REPORT_SQL
from cashtide.scaling.scratch import create_scratch_folder
from cashtide.sources.tables import read_table, read_tables


def _with_clean_export_ctes(
    statement: str, source: str = "raw_movements", order_by: str = "ingest_order"
) -> str:
    return f"WITH movements AS ({sql.clean_ledger(source, order_by)}), products AS ({sql.CLEAN_PRODUCTS}) {statement}"


def report_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily sheet: flows, movement count and running balance per day and currency."""
    return liquidity.daily_report(_load_clean_movements(spark, folder))


REPORT_DAILY_FLOW_SQL = _with_clean_export_ctes(ledger.DAILY_REPORT_SQL)


def report_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly sheet: flows per month and currency."""
    return flows.monthly_summary(_load_clean_movements(spark, folder))


REPORT_MONTHLY_SUMMARY_SQL = _with_clean_export_ctes(ledger.MONTHLY_SUMMARY_SQL)


def report_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product sheet: count, inflow, outflow and mean amount per product and currency."""
    return products.product_summary(
        _load_clean_movements(spark, folder), _load_clean_products(spark, folder)
    )


REPORT_BY_PRODUCT_SQL = _with_clean_export_ctes(ledger.PRODUCT_SUMMARY_SQL)


def report_top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Build the counterparty sheet: the top ten non-null counterparties by gross volume."""
    return counterparties.counterparty_report(_load_clean_movements(spark, folder))


REPORT_TOP_COUNTERPARTIES_SQL = _with_clean_export_ctes(COUNTERPARTY_REPORT_SQL)


def report_liquidity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the alert sheet: days with negative PEN net flow and their balance, or a placeholder row if none."""
    return alerts.alerts_or_placeholder(
        alerts.liquidity_alerts(_load_clean_movements(spark, folder))
    )


_ALERT_SHEET = f"""
    SELECT value_date, net_flow, balance,
           CASE WHEN value_date IS NULL THEN 'Sin alertas en el período' ELSE '⚠ FLUJO NEGATIVO' END AS status
    FROM (SELECT 'PEN' AS watched) LEFT JOIN ({ledger.DAILY_REPORT_SQL}) ON currency = watched AND net_flow < 0
    ORDER BY net_flow, value_date"""

REPORT_LIQUIDITY_ALERTS_SQL = _with_clean_export_ctes(_ALERT_SHEET)


def report_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Build the detail sheet: all cleaned movements with product names, excluding helper columns."""
    return filters.movement_detail(
        _load_clean_movements(spark, folder, _load_clean_products(spark, folder))
    )


REPORT_DETAIL_SQL = sql.enriched_clean_ledger()


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of the period, movement count, active days, PEN and USD totals and alert days."""
    return summary.executive_summary(_load_clean_movements(spark, folder))


_HEADLINES = ", ".join(
    f"(SELECT {measure} FROM ({dashboard.CURRENCY_TOTALS_SQL}) WHERE currency = '{currency}') AS {currency.lower()}_{measure}"
    for currency in ("PEN", "USD")
    for measure in flows.FLOW_MEASURES
)

EXECUTIVE_SUMMARY_SQL = _with_clean_export_ctes(f"""
    SELECT *, {_HEADLINES}, (SELECT count(*) FROM ({ledger.NEGATIVE_FLOW_DAYS_SQL})) AS alert_days
    FROM ({ledger.PERIOD_PROFILE_SQL})""")


def executive_summary_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Format the six headline totals as aligned currency strings."""
    return summary.headline_amounts(_load_clean_movements(spark, folder))


EXECUTIVE_SUMMARY_AMOUNTS_SQL = _with_clean_export_ctes(
    f"""
    SELECT *, printf('%-3s%18s', CASE currency WHEN 'PEN' THEN 'S/' ELSE '$' END,
                     CASE WHEN total < 0 THEN '-' ELSE '' END || format('{{:,}}', floor(abs(total))::BIGINT)
                     || right(total::VARCHAR, 3)) AS total_text
    FROM ({dashboard.CURRENCY_TOTALS_SQL}) UNPIVOT (total FOR measure IN (inflow, outflow, net_flow))"""
)


def report_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the sheets by totalling amounts with an unknown direction, no product name or no counterparty."""
    return review.report_tie_out(
        _load_clean_movements(spark, folder, _load_clean_products(spark, folder))
    )


REPORT_TIE_OUT_SQL = f"""
    SELECT {sql.MONTH} AS month, currency, {sql.INFLOW} AS inflow, {sql.OUTFLOW} AS outflow,
           {sql.OTHER} AS other_amount, sum({sql.NET}) AS net_flow,
           coalesce(sum({sql.NET}) FILTER (product_name IS NULL), 0) AS net_without_product,
           coalesce(sum({sql.NET}) FILTER (counterparty IS NULL), 0) AS net_without_counterparty
    FROM ({sql.enriched_clean_ledger()}) GROUP BY ALL"""


def report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 2025-07-01 report from the raw CSV lines and return each sheet's control total.

    :func:`cashtide.jobs.report.run_report` runs the same job from CSV files, for any output folder and run date.
    """
    lines_df = read_table(spark, folder, "movement_lines")
    output_folder = create_scratch_folder(spark, "report")
    return compute_sheet_totals(
        run_report_from_lines(
            lines_df,
            _load_clean_products(spark, folder),
            output_folder,
            datetime.date(2025, 7, 1),
        )
    )


_SHEETS = {
    "daily_flow": ("net_flow", ledger.DAILY_REPORT_SQL),
    "monthly_summary": ("net_flow", ledger.MONTHLY_SUMMARY_SQL),
    "by_product": ("inflow", ledger.PRODUCT_SUMMARY_SQL),
    "top_counterparties": ("volume", COUNTERPARTY_REPORT_SQL),
    "liquidity_alerts": ("net_flow", _ALERT_SHEET),
    "detail": ("amount", "SELECT * FROM movements"),
}

SHEET_TOTALS_SQL = sql.control_totals("sheet", _SHEETS)

REPORT_RUN_SQL = _with_clean_export_ctes(
    SHEET_TOTALS_SQL, f"({loading.CSV_LEDGER_READ_SQL})", "file_id, line_no"
)


def report_bundle_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Friday and Monday reports, rerun Monday's with late data, and return the archive's control totals."""
    raw_df, raw_products_df = read_tables(
        spark, folder, "raw_movements", "raw_products"
    )
    catalogue = clean_products(raw_products_df)
    friday = datetime.date(2025, 6, 27)
    monday = datetime.date(2025, 6, 30)
    archive = ReportArchive(spark, create_scratch_folder(spark, "reports"))
    archive.publish(
        friday,
        raw_df.filter("received_at < TIMESTAMP_NTZ '2025-06-28 00:00:00'"),
        catalogue,
    )
    archive.publish(
        monday,
        raw_df.filter("received_at < TIMESTAMP_NTZ '2025-06-30 12:00:00'"),
        catalogue,
    )
    archive.publish(monday, raw_df, catalogue)
    return archive.control_totals()


REPORT_BUNDLE_RERUN_SQL = f"""
    SELECT DATE '2025-06-27' AS run_date, *
    FROM ({_with_clean_export_ctes(SHEET_TOTALS_SQL, "(SELECT * FROM raw_movements WHERE received_at < '2025-06-28')")})
    UNION ALL SELECT DATE '2025-06-30', * FROM ({_with_clean_export_ctes(SHEET_TOTALS_SQL)})"""


def report_reissue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a report with a noon cutoff, republish it with all rows, and return the row-level changes."""
    raw_df = read_table(spark, folder, "raw_movements")
    catalogue = _load_clean_products(spark, folder)
    output_folder = create_scratch_folder(spark, "reports")
    report_name = f"report_{uuid.uuid4().hex}"
    run_date = datetime.date(2025, 6, 30)
    before_noon_df = raw_df.filter("received_at < TIMESTAMP_NTZ '2025-06-30 12:00:00'")
    ReportArchive(spark, output_folder).publish(
        run_date, before_noon_df, catalogue, register_as=report_name
    )
    ReportArchive(spark, output_folder).publish(
        run_date, raw_df, catalogue, changes=True, register_as=report_name
    )
    return spark.table(f"{get_report_database_name(report_name, run_date)}.changes")


def _build_report_sql(source: str) -> str:
    sheet_queries = [
        f"""SELECT '{sheet}' AS sheet, {item}::VARCHAR AS item, {currency}::VARCHAR AS currency,
                   {_SHEETS[sheet][0]}::DECIMAL(38, 2) AS figure, to_json(s)::VARCHAR AS content
            FROM ({_SHEETS[sheet][1]}) s"""
        for sheet, (item, currency) in SHEET_KEYS.items()
    ]
    return _with_clean_export_ctes(" UNION ALL ".join(sheet_queries), source)


REPORT_REISSUE_CHANGES_SQL = f"""
    SELECT sheet, item, currency,
           CASE WHEN min(issue) = 2 THEN 'added' WHEN max(issue) = 1 THEN 'removed' ELSE 'changed' END AS row_change,
           max(figure) FILTER (issue = 1) AS old_figure, max(figure) FILTER (issue = 2) AS new_figure
    FROM (SELECT 1 AS issue, * FROM ({_build_report_sql("(SELECT * FROM raw_movements WHERE received_at < '2025-06-30 12:00')")})
          UNION ALL SELECT 2, * FROM ({_build_report_sql("raw_movements")}))
    GROUP BY 1, 2, 3 HAVING count(DISTINCT content) = count(*)"""


def _load_clean_movements(
    spark: SparkSession, folder: str, catalogue: DataFrame | None = None
) -> DataFrame:
    return clean_movements(read_table(spark, folder, "raw_movements"), catalogue)


def _load_clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return clean_products(read_table(spark, folder, "raw_products"))
