"""Datasets for the dashboard's charts and filters."""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.dashboard import (
    DATASETS,
    publish_selections,
    refresh_dashboard,
    compute_selection_totals,
)
from cashtide.operators import (
    alerts,
    catalog,
    filters,
    flows,
    liquidity,
    products,
    selections,
)
from cashtide.plans import sql
from cashtide.plans.ledger import LIQUIDITY_POSITION_SQL
from cashtide.scaling.scratch import create_scratch_folder
from cashtide.sources.tables import read_table, read_tables


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard tables and return the filterable table of flows by day, currency and product."""
    ledger_tables = read_tables(spark, folder, "movements", "products")
    return refresh_dashboard(
        *ledger_tables, create_scratch_folder(spark, "dashboard")
    ).read("flows")


DASHBOARD_REFRESH_SQL = f"""
    SELECT value_date, currency, product_name, {sql.FLOWS}, count(*) AS n_movements
    FROM movements LEFT JOIN products USING (product_id) GROUP BY ALL"""


def currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return total inflow, outflow and net flow in PEN and USD for the KPI cards."""
    return flows.currency_totals(read_table(spark, folder, "movements"))


CURRENCY_TOTALS_SQL = f"""
    SELECT currency, {sql.FLOWS} FROM {sql.CURRENCIES} LEFT JOIN movements USING (currency) GROUP BY 1"""


def monthly_net_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly net flow pivoted by currency for the grouped bar chart."""
    return flows.monthly_net_by_currency(read_table(spark, folder, "movements"))


MONTHLY_NET_BY_CURRENCY_SQL = f"""
    SELECT {sql.MONTH} AS month, coalesce(sum({sql.NET}) FILTER (currency = 'PEN'), 0) AS pen_net_flow,
           coalesce(sum({sql.NET}) FILTER (currency = 'USD'), 0) AS usd_net_flow
    FROM movements GROUP BY 1 ORDER BY 1"""


def liquidity_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each currency's balance on every active date for the stacked area chart."""
    return liquidity.liquidity_series(read_table(spark, folder, "movements"))


LIQUIDITY_SERIES_SQL = f"""
    WITH grid AS (
        SELECT value_date,
               unnest((SELECT list(DISTINCT currency) FROM movements WHERE currency IS NOT NULL)) AS currency
        FROM (SELECT DISTINCT value_date FROM movements))
    SELECT *, sum(net_flow) OVER (PARTITION BY currency ORDER BY value_date) AS balance
    FROM (SELECT value_date, currency, coalesce(sum({sql.NET}), 0) AS net_flow
          FROM grid LEFT JOIN movements USING (value_date, currency) GROUP BY ALL)
    ORDER BY 1, 2"""


def product_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return inflow, outflow and gross volume per product for the bar chart, ordered by descending inflow."""
    return products.product_distribution(
        *read_tables(spark, folder, "movements", "products")
    )


PRODUCT_DISTRIBUTION_SQL = f"""
    SELECT product_name, {sql.INFLOW} AS inflow, {sql.OUTFLOW} AS outflow, sum(amount) AS volume
    FROM movements JOIN products USING (product_id) GROUP BY 1 ORDER BY inflow DESC, 1"""


def critical_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 31 days with the most negative PEN net flow, and their balances, for the alert table."""
    return alerts.critical_days(read_table(spark, folder, "movements"))


CRITICAL_DAYS_SQL = f"""
    SELECT value_date, net_flow, balance, row_number() OVER (ORDER BY net_flow, value_date)::INT AS severity_rank
    FROM ({LIQUIDITY_POSITION_SQL}) WHERE currency = 'PEN' AND net_flow < 0 ORDER BY severity_rank LIMIT 31"""


def slice_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2024 PEN movements for products 1, 2 and 13, enriched with product details."""
    movements_df, products_df = read_tables(spark, folder, "movements", "products")
    start = datetime.date(2024, 1, 1)
    end = datetime.date(2024, 12, 31)
    return catalog.enrich_with_product(
        filters.slice_movements(movements_df, ["PEN"], [1, 2, 13], start, end),
        products_df,
    )


SLICE_MOVEMENTS_SQL = """
    SELECT * FROM movements LEFT JOIN products USING (product_id)
    WHERE currency = 'PEN' AND product_id IN (1, 2, 13) AND year(value_date) = 2024"""


def filtered_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI card totals for each saved selection."""
    return selections.filtered_cards(*_load_daily_flows_and_selections(spark, folder))


_PASSING_BOTH_LISTS = """
    SELECT * FROM movements LEFT JOIN products USING (product_id)
    JOIN dashboard_filters ON (coalesce(len(currencies), 0) = 0 OR list_contains(currencies, currency))
         AND (coalesce(len(product_names), 0) = 0 OR list_contains(product_names, product_name))"""
_IN_VIEW = "value_date BETWEEN coalesce(start_date, value_date) AND coalesce(end_date, value_date)"
SELECTED_MOVEMENTS_SQL = f"{_PASSING_BOTH_LISTS} WHERE {_IN_VIEW}"

FILTERED_CARDS_SQL = f"""
    SELECT filter_id, currency, {sql.FLOWS}, count(movement_id) AS n_movements
    FROM (SELECT filter_id, unnest(['PEN', 'USD']) AS currency FROM dashboard_filters)
    LEFT JOIN ({SELECTED_MOVEMENTS_SQL}) USING (filter_id, currency) GROUP BY ALL"""


def filtered_liquidity_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved selection's running balance, both excluding and including flows before its start date."""
    return selections.filtered_liquidity_position(
        *_load_daily_flows_and_selections(spark, folder)
    )


FILTERED_LIQUIDITY_POSITION_SQL = f"""
    SELECT filter_id, currency, value_date, net_flow, sum(net_flow) FILTER (in_view) OVER so_far AS view_balance,
           sum(net_flow) OVER so_far AS balance
    FROM (SELECT filter_id, currency, value_date, {_IN_VIEW} AS in_view, sum({sql.NET}) AS net_flow
          FROM ({_PASSING_BOTH_LISTS}) GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY filter_id, currency ORDER BY value_date) QUALIFY in_view"""


def dashboard_selection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every dashboard dataset for all saved selections and return their control totals."""
    movements_df, products_df, selections_df = read_tables(
        spark, folder, "movements", "products", "dashboard_filters"
    )
    database = f"dashboard_{uuid.uuid4().hex}"
    publish_selections(
        movements_df,
        products_df,
        create_scratch_folder(spark, "selections"),
        selections_df,
        database,
    )
    return compute_selection_totals(selections_df, database)


DASHBOARD_SELECTION_RUN_SQL = f"""
    WITH selected AS MATERIALIZED ({SELECTED_MOVEMENTS_SQL}),
    days AS (SELECT filter_id, currency, value_date, sum({sql.NET}) AS net FROM selected GROUP BY ALL),
    published(filter_id, dataset, value) AS (
        SELECT filter_id, 'currency_totals', sum(net)
        FROM (SELECT filter_id, unnest(['PEN', 'USD']) AS currency FROM dashboard_filters)
        LEFT JOIN days USING (filter_id, currency) GROUP BY filter_id, currency
        UNION ALL
        SELECT filter_id, 'monthly_net_by_currency', sum(net) FILTER (currency IN ('PEN', 'USD'))
        FROM days GROUP BY filter_id, {sql.MONTH}
        UNION ALL
        SELECT filter_id, 'liquidity_series', sum(net) OVER (PARTITION BY filter_id, currency ORDER BY value_date)
        FROM (SELECT DISTINCT filter_id, value_date FROM days)
        JOIN (SELECT DISTINCT filter_id, currency FROM days WHERE currency IS NOT NULL) USING (filter_id)
        LEFT JOIN days USING (filter_id, currency, value_date)
        UNION ALL
        SELECT filter_id, 'product_distribution', sum(amount)
        FROM selected WHERE product_name IS NOT NULL GROUP BY filter_id, product_name
        UNION ALL
        SELECT filter_id, 'critical_days', net FROM days WHERE currency = 'PEN' AND net < 0
        QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY net) <= 31
        UNION ALL
        SELECT filter_id, 'detail', amount FROM selected)
    SELECT filter_id, dataset, count(published.dataset) AS n_rows, coalesce(sum(value), 0) AS control_total
    FROM (SELECT filter_id, unnest({list(DATASETS)}) AS dataset FROM dashboard_filters)
    LEFT JOIN published USING (filter_id, dataset) GROUP BY 1, 2"""


def _load_daily_flows_and_selections(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    daily_flows_df = products.daily_product_flow(
        *read_tables(spark, folder, "movements", "products")
    )
    return daily_flows_df, read_table(spark, folder, "dashboard_filters")
