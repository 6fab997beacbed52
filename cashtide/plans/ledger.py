"""Flows, liquidity, alerts and product reports over the stored ledger."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators import (
    alerts,
    catalog,
    coverage,
    filters,
    flows,
    liquidity,
    products,
    summary,
)
from cashtide.plans import sql
from cashtide.sources.tables import read_table, read_tables


def daily_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily inflow, outflow and net flow per currency."""
    return flows.daily_net_flow(read_table(spark, folder, "movements"))


DAILY_NET_FLOW_SQL = f"SELECT value_date, currency, {sql.FLOWS} FROM movements GROUP BY ALL ORDER BY 1, 2"


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily flows and movement counts per currency."""
    return flows.daily_activity(read_table(spark, folder, "movements"))


DAILY_ACTIVITY_SQL = f"""
    SELECT value_date, currency, {sql.FLOWS}, count(*) AS n_movements FROM movements GROUP BY ALL ORDER BY 1, 2"""


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly inflow, outflow and net flow per currency."""
    return flows.monthly_summary(read_table(spark, folder, "movements"))


MONTHLY_SUMMARY_SQL = f"SELECT {sql.MONTH} AS month, currency, {sql.FLOWS} FROM movements GROUP BY ALL ORDER BY 1, 2"


def period_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger's date range, movement count and number of active dates."""
    return summary.period_profile(read_table(spark, folder, "movements"))


PERIOD_PROFILE_SQL = """
    SELECT min(value_date) AS first_date, max(value_date) AS last_date, count(*) AS n_movements,
           count(DISTINCT value_date) AS n_days
    FROM movements"""


def earliest_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five movements in date order as a preview."""
    return filters.earliest_movements(read_table(spark, folder, "movements"))


EARLIEST_MOVEMENTS_SQL = (
    "SELECT * FROM movements ORDER BY value_date, movement_id LIMIT 5"
)


def business_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ledger with the business calendar, flagging weekdays without movements and weekend activity."""
    return coverage.business_day_coverage(read_table(spark, folder, "movements"))


BUSINESS_DAY_COVERAGE_SQL = """
    WITH days AS (
        SELECT unnest(generate_series(min(value_date), max(value_date), INTERVAL 1 DAY))::DATE AS value_date
        FROM movements)
    SELECT value_date, count(movement_id) AS n_movements,
           CASE WHEN isodow(value_date) > 5 THEN 'weekend' WHEN n_movements > 0 THEN 'active' ELSE 'missing' END
               AS status
    FROM days LEFT JOIN movements USING (value_date)
    GROUP BY value_date HAVING isodow(value_date) <= 5 OR n_movements > 0"""


def liquidity_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily running liquidity position per currency."""
    return liquidity.liquidity_position(read_table(spark, folder, "movements"))


LIQUIDITY_POSITION_SQL = f"""
    SELECT *, sum(net_flow) OVER (PARTITION BY currency ORDER BY value_date) AS balance
    FROM (SELECT value_date, currency, sum({sql.NET}) AS net_flow FROM movements GROUP BY ALL) ORDER BY 1, 2"""


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return flows, movement count and balance per day and currency for the daily report's first sheet."""
    return liquidity.daily_report(read_table(spark, folder, "movements"))


DAILY_REPORT_SQL = f"""
    SELECT *, sum(net_flow) OVER (PARTITION BY currency ORDER BY value_date) AS balance
    FROM (SELECT value_date, currency, {sql.FLOWS}, count(movement_id) AS n_movements FROM movements GROUP BY ALL)
    ORDER BY 1, 2"""


def movement_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running balance per currency after each movement."""
    return liquidity.movement_running_balance(read_table(spark, folder, "movements"))


MOVEMENT_RUNNING_BALANCE_SQL = f"""
    SELECT movement_id, value_date, currency, {sql.NET} AS signed_amount,
           sum({sql.NET}) OVER (PARTITION BY currency ORDER BY value_date, movement_id) AS balance
    FROM movements"""


def monthly_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Return a monthly cash rollforward per currency, from opening to closing balance."""
    return liquidity.monthly_rollforward(read_table(spark, folder, "movements"))


_MONTHS_SINCE_FIRST = """strftime(unnest(generate_series(
    date_trunc('month', min(value_date)), (SELECT max(value_date) FROM movements), INTERVAL 1 MONTH)), '%Y-%m')"""

MONTHLY_ROLLFORWARD_SQL = f"""
    WITH months AS (SELECT currency, {_MONTHS_SINCE_FIRST} AS month FROM movements GROUP BY currency),
    totals AS (
        SELECT months.currency, month, {sql.FLOWS}, coalesce({sql.OTHER}, 0) AS other_amount
        FROM months LEFT JOIN movements m ON m.currency IS NOT DISTINCT FROM months.currency AND {sql.MONTH} = month
        GROUP BY ALL)
    SELECT currency, month, sum(net_flow) OVER so_far - net_flow AS opening_balance, inflow, outflow, other_amount,
           sum(net_flow) OVER so_far AS closing_balance
    FROM totals WINDOW so_far AS (PARTITION BY currency ORDER BY month)"""


def rolling_flow_30_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return flows and the number of negative-flow days per currency over a trailing 30-day window."""
    return liquidity.rolling_flow(read_table(spark, folder, "movements"), days=30)


ROLLING_FLOW_30_DAYS_SQL = f"""
    WITH daily AS ({DAILY_NET_FLOW_SQL})
    SELECT d.currency, d.value_date, sum(p.inflow) AS inflow, sum(p.outflow) AS outflow, sum(p.net_flow) AS net_flow,
           count(*) AS active_days, count(*) FILTER (p.net_flow < 0) AS negative_days
    FROM daily d JOIN daily p ON p.currency = d.currency AND p.value_date BETWEEN d.value_date - 29 AND d.value_date
    GROUP BY ALL"""


def liquidity_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily drawdown from the running peak balance per currency."""
    return liquidity.liquidity_drawdown(read_table(spark, folder, "movements"))


LIQUIDITY_DRAWDOWN_SQL = f"""
    SELECT currency, value_date, balance, peak_balance,
           max(value_date) FILTER (balance = peak_balance) OVER (PARTITION BY currency ORDER BY value_date)
               AS peak_date,
           peak_balance - balance AS drawdown
    FROM (SELECT *, greatest(max(balance) OVER (PARTITION BY currency ORDER BY value_date), 0) AS peak_balance
          FROM ({LIQUIDITY_POSITION_SQL}) WHERE currency IS NOT NULL)"""


def negative_flow_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each day with negative PEN net flow, most negative first."""
    return alerts.negative_flow_days(read_table(spark, folder, "movements"))


NEGATIVE_FLOW_DAYS_SQL = f"""
    SELECT value_date, net_flow, '⚠ ALERTA: Flujo negativo' AS status
    FROM ({DAILY_NET_FLOW_SQL}) WHERE currency = 'PEN' AND net_flow < 0 ORDER BY net_flow, value_date"""


def liquidity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all days with negative PEN net flow and their balances, most negative flow first."""
    return alerts.liquidity_alerts(read_table(spark, folder, "movements"))


LIQUIDITY_ALERTS_SQL = f"""
    SELECT value_date, net_flow, balance, '⚠ FLUJO NEGATIVO' AS status
    FROM ({LIQUIDITY_POSITION_SQL}) WHERE currency = 'PEN' AND net_flow < 0 ORDER BY net_flow, value_date"""


def negative_flow_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaks of consecutive negative-flow days, with their length and total net flow."""
    return alerts.negative_flow_streaks(read_table(spark, folder, "movements"))


NEGATIVE_FLOW_STREAKS_SQL = f"""
    SELECT currency, min(value_date) AS start_date, max(value_date) AS end_date, count(*) AS n_days,
           sum(net_flow) AS net_flow, min(net_flow) AS worst_day_flow
    FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY value_date)
                    - row_number() OVER (PARTITION BY currency, net_flow < 0 ORDER BY value_date) AS run
          FROM ({DAILY_NET_FLOW_SQL}) WHERE currency IS NOT NULL)
    WHERE net_flow < 0 GROUP BY currency, run"""


def alert_day_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three product-counterparty pairs with the largest net outflow on each alert day."""
    return alerts.alert_day_drivers(
        *read_tables(spark, folder, "movements", "products")
    )


ALERT_DAY_DRIVERS_SQL = f"""
    SELECT value_date,
           row_number() OVER (PARTITION BY value_date ORDER BY net_flow, product_name, counterparty)::INT
               AS driver_rank,
           product_name, counterparty, net_flow, sum(net_flow) OVER (PARTITION BY value_date) AS day_net_flow
    FROM (SELECT value_date, product_name, counterparty, sum({sql.NET}) AS net_flow
          FROM movements LEFT JOIN products USING (product_id) WHERE currency = 'PEN' GROUP BY ALL)
    QUALIFY driver_rank <= 3 AND net_flow < 0 AND day_net_flow < 0"""


def product_inflow_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Return movement count, inflow, outflow and average inflow ticket size per product and currency."""
    return products.product_inflow_ticket(
        *read_tables(spark, folder, "movements", "products")
    )


PRODUCT_INFLOW_TICKET_SQL = f"""
    SELECT product_name, currency, count(*) AS n_movements, {sql.INFLOW} AS inflow, {sql.OUTFLOW} AS outflow,
           {sql.mean(sql.INFLOW)} AS inflow_ticket
    FROM movements JOIN products USING (product_id) GROUP BY 1, 2 ORDER BY inflow DESC, 1, 2"""


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return movement count, inflow, outflow and mean amount per product and currency."""
    return products.product_summary(
        *read_tables(spark, folder, "movements", "products")
    )


PRODUCT_SUMMARY_SQL = f"""
    SELECT product_name, currency, count(movement_id) AS n_movements, {sql.INFLOW} AS inflow,
           {sql.OUTFLOW} AS outflow, {sql.mean("sum(amount)", half_even=True)} AS avg_amount
    FROM movements JOIN products USING (product_id) WHERE product_name IS NOT NULL
    GROUP BY 1, 2 ORDER BY inflow DESC, 1, 2"""


def weekly_product_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return net flow per week, product and currency."""
    return products.weekly_product_flow(
        *read_tables(spark, folder, "movements", "products")
    )


WEEKLY_PRODUCT_FLOW_SQL = f"""
    SELECT {sql.WEEK} AS week_start, product_name, currency, sum({sql.NET}) AS net_flow
    FROM movements JOIN products USING (product_id) GROUP BY ALL ORDER BY 1, 2, 3"""


def weekly_liquidity_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weeks with the highest and lowest net flow per product and currency."""
    return products.weekly_liquidity_extremes(
        *read_tables(spark, folder, "movements", "products")
    )


WEEKLY_LIQUIDITY_EXTREMES_SQL = f"""
    SELECT product_name, currency, count(*) AS n_weeks,
           first(week_start ORDER BY net_flow DESC, week_start) AS best_week, max(net_flow) AS best_net_flow,
           first(week_start ORDER BY net_flow, week_start) AS worst_week, min(net_flow) AS worst_net_flow
    FROM ({WEEKLY_PRODUCT_FLOW_SQL}) GROUP BY 1, 2"""


def product_month_end_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end balances per product and currency, forward-filling months with no movements."""
    return products.product_month_end_position(
        *read_tables(spark, folder, "movements", "products")
    )


PRODUCT_MONTH_END_POSITION_SQL = f"""
    WITH named AS (SELECT * FROM movements LEFT JOIN products USING (product_id)),
    months AS (SELECT product_name, currency, {_MONTHS_SINCE_FIRST} AS month FROM named GROUP BY 1, 2)
    SELECT *, sum(net_flow) OVER (PARTITION BY product_name, currency ORDER BY month) AS balance
    FROM (SELECT months.*, coalesce(sum({sql.NET}), 0) AS net_flow
          FROM months LEFT JOIN named ON named.product_name IS NOT DISTINCT FROM months.product_name
               AND named.currency IS NOT DISTINCT FROM months.currency AND {sql.MONTH} = month
          GROUP BY ALL)"""


def flow_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cube of flows by month, currency and product, including subtotals."""
    return products.flow_cube(*read_tables(spark, folder, "movements", "products"))


FLOW_CUBE_SQL = f"""
    SELECT month, currency, product_name, grouping(month) = 1 AS all_months, grouping(currency) = 1 AS all_currencies,
           grouping(product_name) = 1 AS all_products, {sql.FLOWS}, count(*) AS n_movements
    FROM (SELECT *, {sql.MONTH} AS month FROM movements LEFT JOIN products USING (product_id))
    GROUP BY CUBE (month, currency, product_name) HAVING count(*) > 0"""


def fill_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default description for each movement whose description is null."""
    return catalog.fill_descriptions(
        *read_tables(spark, folder, "movements", "products")
    )


FILL_DESCRIPTIONS_SQL = """
    SELECT movement_id, product_name, coalesce(product_name || ' - ' || counterparty, product_name, counterparty)
           AS description
    FROM movements m LEFT JOIN products USING (product_id) WHERE m.description IS NULL"""
