"""Registry of named streaming jobs, each reading from a directory of append-only input tables."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from cashtide.sources.tables import read_tables, stream_table
from cashtide.streaming import feed, raw_rows
from cashtide.streaming.runner import LiveTables

# Job name -> (job factory, streaming source table, static input tables).
LIVE_JOBS: dict[str, tuple[Callable[..., LiveTables], str, list[str]]] = {
    "daily_position": (feed.live_daily_position, "movement_feed", []),
    "intraday_flow": (feed.live_intraday_flow, "movement_feed", []),
    "weekly_product_flow": (
        feed.live_weekly_product_flow,
        "movement_feed",
        ["products"],
    ),
    "top_counterparties": (feed.live_top_counterparties, "movement_feed", []),
    "liquidity_alerts": (feed.live_liquidity_alerts, "movement_feed", ["movements"]),
    "quality_monitor": (raw_rows.live_quality_monitor, "raw_movements", []),
    "clean_ledger": (raw_rows.live_clean_ledger, "raw_movements", ["raw_products"]),
}


def build_live_job(spark: SparkSession, directory: str, name: str) -> LiveTables:
    """Build the named streaming job over the tables in ``directory`` without starting it."""
    job_factory, source_table, static_tables = LIVE_JOBS[name]
    return job_factory(
        stream_table(spark, directory, source_table),
        *read_tables(spark, directory, *static_tables)
    )
