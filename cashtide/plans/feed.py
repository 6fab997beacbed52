"""Batch and streaming queries over the feed of new postings."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.position import DailyPosition
from cashtide.operators import postings
from cashtide.plans import ledger, sql
from cashtide.scaling.scratch import create_scratch_folder
from cashtide.sources.tables import read_table, read_tables, stream_table
from cashtide.streaming import feed

_POSTINGS = "(SELECT DISTINCT * FROM movement_feed)"
_LEDGER_AND_NEW_POSTINGS = f"""(
    SELECT *, true AS stored FROM movements
    UNION ALL SELECT {sql.LEDGER_COLUMNS}, false FROM {_POSTINGS} ANTI JOIN movements USING (movement_id))"""


def intraday_liquidity_low(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest intraday position per currency and posting day, which end-of-day net flow does not show."""
    return postings.intraday_liquidity_low(read_table(spark, folder, "movement_feed"))


INTRADAY_LIQUIDITY_LOW_SQL = f"""
    SELECT currency, posted_at::DATE AS posting_date, min(level) AS lowest_position,
           first(posted_at ORDER BY level, posted_at) AS lowest_at, arg_max(level, posted_at) AS net_flow,
           greatest(-min(level), 0) AS funding_need
    FROM (SELECT *, sum({sql.NET}) OVER (PARTITION BY currency, posted_at::DATE ORDER BY posted_at) AS level
          FROM {_POSTINGS} WHERE currency IS NOT NULL)
    GROUP BY 1, 2"""


def month_close_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return restatements of monthly net flow caused by postings made after month-end close."""
    return postings.month_close_restatements(read_table(spark, folder, "movement_feed"))


MONTH_CLOSE_RESTATEMENTS_SQL = f"""
    SELECT {sql.MONTH} AS month, currency, coalesce(sum({sql.NET}) FILTER (NOT late), 0) AS net_at_close,
           coalesce(sum({sql.NET}) FILTER (late), 0) AS late_net_flow, sum({sql.NET}) AS net_flow,
           count(*) FILTER (late) AS n_late, (max(posted_at::DATE - value_date) FILTER (late))::INT AS max_delay_days
    FROM (SELECT *, posted_at >= date_trunc('month', value_date) + INTERVAL 1 MONTH AS late FROM {_POSTINGS})
    GROUP BY 1, 2"""


def daily_position_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ledger's daily position, then update it with the feed's new and back-dated postings."""
    movements_df, feed_df = read_tables(spark, folder, "movements", "movement_feed")
    position = DailyPosition(spark, create_scratch_folder(spark, "position"))
    position.rebuild(movements_df)
    return position.apply(feed_df, movements_df)


DAILY_POSITION_REFRESH_SQL = f"""
    SELECT n.*, CASE WHEN o.value_date IS NULL THEN 'inserted'
                     WHEN n.net_flow = o.net_flow AND n.balance = o.balance THEN 'unchanged'
                     ELSE 'updated' END AS row_change
    FROM (SELECT *, sum(net_flow) OVER (PARTITION BY currency ORDER BY value_date) AS balance
          FROM (SELECT value_date, currency, sum({sql.NET}) AS net_flow FROM {_LEDGER_AND_NEW_POSTINGS} GROUP BY ALL)) n
    LEFT JOIN ({ledger.LIQUIDITY_POSITION_SQL}) o
         ON o.value_date = n.value_date AND o.currency IS NOT DISTINCT FROM n.currency"""


def stream_daily_position(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily flows and the running position from the streaming feed."""
    streaming_job = feed.live_daily_position(
        stream_table(spark, folder, "movement_feed")
    )
    return streaming_job.catch_up(create_scratch_folder(spark, "live-position")).read(
        "daily_position"
    )


STREAM_DAILY_POSITION_SQL = f"""
    SELECT *, sum(net_flow) OVER (PARTITION BY currency ORDER BY value_date) AS balance
    FROM (SELECT value_date, currency, {sql.FLOWS}, count(*) AS n_movements FROM {_POSTINGS} GROUP BY ALL)"""


def stream_intraday_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate flows from the streaming feed over one-hour windows that slide every 15 minutes."""
    streaming_job = feed.live_intraday_flow(
        stream_table(spark, folder, "movement_feed")
    )
    return streaming_job.catch_up(create_scratch_folder(spark, "live-intraday")).read(
        "intraday_flow"
    )


STREAM_INTRADAY_FLOW_SQL = f"""
    SELECT window_start, currency, {sql.FLOWS}, count(*) AS n_movements
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, posted_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
          FROM {_POSTINGS})
    GROUP BY ALL"""


def stream_weekly_product_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Update weekly net flow per product from the streaming feed and the static product catalog."""
    products_df = read_table(spark, folder, "products")
    streaming_job = feed.live_weekly_product_flow(
        stream_table(spark, folder, "movement_feed"), products_df
    )
    return streaming_job.catch_up(create_scratch_folder(spark, "live-weeks")).read(
        "weekly_product_flow"
    )


STREAM_WEEKLY_PRODUCT_FLOW_SQL = f"""
    SELECT {sql.WEEK} AS week_start, product_name, currency, sum({sql.NET}) AS net_flow
    FROM {_POSTINGS} JOIN products USING (product_id) GROUP BY ALL"""


def stream_top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten counterparties by volume in each currency from the streaming feed."""
    streaming_job = feed.live_top_counterparties(
        stream_table(spark, folder, "movement_feed")
    )
    return streaming_job.catch_up(create_scratch_folder(spark, "live-ranking")).read(
        "ranking"
    )


STREAM_TOP_COUNTERPARTIES_SQL = f"""
    SELECT currency,
           row_number() OVER (PARTITION BY currency ORDER BY sum(amount) DESC, counterparty)::INT AS volume_rank,
           counterparty, count(*) AS n_movements, sum(amount) AS volume
    FROM {_POSTINGS} WHERE counterparty IS NOT NULL AND currency IN ('PEN', 'USD')
    GROUP BY currency, counterparty QUALIFY volume_rank <= 10"""


def stream_liquidity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise and clear negative-flow alerts by combining streamed postings with the stored ledger."""
    movements_df = read_table(spark, folder, "movements")
    streaming_job = feed.live_liquidity_alerts(
        stream_table(spark, folder, "movement_feed"), movements_df
    )
    return streaming_job.catch_up(create_scratch_folder(spark, "live-alerts")).read(
        "alerts"
    )


STREAM_LIQUIDITY_ALERTS_SQL = f"""
    SELECT *, CASE WHEN stored_net_flow < 0 AND net_flow < 0 THEN 'standing' WHEN net_flow < 0 THEN 'raised'
                   ELSE 'cleared' END AS status
    FROM (SELECT value_date, coalesce(sum({sql.NET}) FILTER (stored), 0) AS stored_net_flow, sum({sql.NET}) AS net_flow
          FROM {_LEDGER_AND_NEW_POSTINGS} WHERE currency = 'PEN' GROUP BY 1)
    WHERE stored_net_flow < 0 OR net_flow < 0"""
