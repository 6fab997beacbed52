"""Tables updated incrementally from the live feed of postings.

Each ID is counted once, however late it or a duplicate arrives, so there is no watermark. Each micro-batch's new
postings are merged into the published totals without reprocessing the history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    pmod,
    window,
    xxhash64,
)

from cashtide.conventions import ALERT_CURRENCY, CURRENCIES
from cashtide.operators.counterparties import top_n_per_group
from cashtide.operators.filters import filter_currency
from cashtide.operators.flows import DAILY_KEYS, aggregate_flows
from cashtide.operators.liquidity import with_balance
from cashtide.operators.postings import FLOW_COLUMNS, find_new_rows
from cashtide.operators.products import SERIES_KEYS, weekly_totals
from cashtide.scaling.scratch import staged
from cashtide.scaling.sizes import shuffle_partitions
from cashtide.sources.publishing import Draft
from cashtide.streaming.runner import LiveTables, add_to_totals

MIN_BUCKETS = 16


def deduplicate_feed(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each posting's ID and ``columns`` only in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a hot key to one task; an aggregation combines them before the
    shuffle. All rows in a batch share its timestamp, even on replay, so a posting is new as long as it has been
    seen with only one batch timestamp.
    """
    timestamped = feed.withColumn("batch_time", current_timestamp())
    flagged = timestamped.groupBy("movement_id", *columns).agg(
        expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return flagged.filter("is_new").drop("is_new")


def live_daily_position(feed: DataFrame) -> LiveTables:
    """Maintain ``daily_position``: flows, count and running balance by date and currency, with backdated postings."""

    def process_batch(postings: DataFrame, draft: Draft) -> None:
        totals = add_to_totals(
            draft, "daily_position", aggregate_flows(postings, DAILY_KEYS), DAILY_KEYS
        )
        draft.replace("daily_position", with_balance(totals))

    return LiveTables(
        deduplicate_feed(feed, ["value_date", *FLOW_COLUMNS]), process_batch
    )


def live_intraday_flow(
    feed: DataFrame, length: str = "60 minutes", every: str = "15 minutes"
) -> LiveTables:
    """Maintain ``intraday_flow``: flows and count per currency in sliding windows over the posting time."""

    def process_batch(postings: DataFrame, draft: Draft) -> None:
        windowed = postings.withColumn(
            "window_start", window("posted_at", length, every).start
        )
        keys = ["window_start", "currency"]
        draft.replace(
            "intraday_flow",
            add_to_totals(
                draft, "intraday_flow", aggregate_flows(windowed, keys), keys
            ),
        )

    return LiveTables(
        deduplicate_feed(feed, ["posted_at", *FLOW_COLUMNS]), process_batch
    )


def live_weekly_product_flow(feed: DataFrame, products: DataFrame) -> LiveTables:
    """Maintain ``weekly_product_flow``: net flow per week, known product and currency."""

    def process_batch(postings: DataFrame, draft: Draft) -> None:
        # Materialize first: if the product table is empty, Spark would skip the batch, including its state update.
        daily = staged(
            aggregate_flows(postings, [*DAILY_KEYS, "product_id"], ["net_flow"])
        )
        totals = add_to_totals(
            draft,
            "weekly_product_flow",
            weekly_totals(daily, products),
            ["week_start", *SERIES_KEYS],
        )
        draft.replace("weekly_product_flow", totals)

    return LiveTables(
        deduplicate_feed(feed, ["value_date", "product_id", *FLOW_COLUMNS]),
        process_batch,
    )


def live_top_counterparties(feed: DataFrame, n: int = 10) -> LiveTables:
    """Maintain ``ranking``: the top ``n`` counterparties by volume per currency.

    A negative amount can demote a top counterparty, so ``volumes`` stores every counterparty's total. It is
    partitioned into hash buckets, whose count is fixed by the first batch. Each batch rewrites only the affected
    buckets and computes the ranking from ``leaders``, the top ``n`` per bucket and currency.
    """
    keys = ["currency", "counterparty"]

    def process_batch(postings: DataFrame, draft: Draft) -> None:
        n_buckets = draft.notes.setdefault(
            "n_buckets", max(shuffle_partitions(postings), MIN_BUCKETS)
        )
        bucket = pmod(xxhash64("counterparty"), lit(n_buckets)).cast("string")
        deltas = staged(
            aggregate_flows(postings, keys, ["n_movements", "volume"]).withColumn(
                "bucket", bucket
            )
        )
        affected_buckets = {
            row.bucket for row in deltas.select("bucket").distinct().collect()
        }
        volumes = add_to_totals(
            draft, "volumes", deltas, [*keys, "bucket"], affected_buckets
        )
        draft.replace_parts(
            "volumes", volumes.select(*deltas.columns), "bucket", affected_buckets
        )

        top_per_bucket = top_n_per_group(
            draft.read("volumes", affected_buckets), ("bucket", "currency"), n
        )
        if "leaders" in draft.tables:
            top_per_bucket = top_per_bucket.union(
                draft.read("leaders").filter(~col("bucket").isin(*affected_buckets))
            )
        draft.replace("leaders", top_per_bucket)
        ranking = top_n_per_group(draft.read("leaders"), ("currency",), n)
        draft.replace(
            "ranking",
            ranking.select(
                "currency", "volume_rank", "counterparty", "n_movements", "volume"
            ),
        )

    eligible_postings = feed.filter(
        isnotnull("counterparty") & col("currency").isin(*CURRENCIES)
    )
    return LiveTables(
        deduplicate_feed(eligible_postings, [*keys, "amount"]), process_batch
    )


def live_liquidity_alerts(
    feed: DataFrame, movements: DataFrame, currency: str = ALERT_CURRENCY
) -> LiveTables:
    """Maintain ``alerts``: dates with negative net flow in the stored ledger, after applying the feed, or both.

    ``status`` is ``standing``, ``raised`` by the feed or ``cleared`` by it. Postings whose ID is in ``movements``
    are skipped. An alert raised by the feed is removed if a later posting makes the day's net flow non-negative.
    """
    status_sql = "CASE WHEN net_flow >= 0 THEN 'cleared' WHEN stored_net_flow >= 0 THEN 'raised' ELSE 'standing' END"

    def process_batch(postings: DataFrame, draft: Draft) -> None:
        if "days" in draft.tables:
            daily_totals = draft.read("days")
        else:
            ledger_totals = aggregate_flows(
                filter_currency(movements, currency), ["value_date"], ["net_flow"]
            )
            daily_totals = ledger_totals.withColumn("stored_net_flow", col("net_flow"))
        deltas = aggregate_flows(
            find_new_rows(staged(postings), movements), ["value_date"], ["net_flow"]
        )
        combined = daily_totals.unionByName(
            deltas.withColumn("stored_net_flow", lit(0))
        )
        draft.replace(
            "days",
            aggregate_flows(combined, ["value_date"], ["stored_net_flow", "net_flow"]),
        )
        negative_days = draft.read("days").filter("stored_net_flow < 0 OR net_flow < 0")
        draft.replace("alerts", negative_days.withColumn("status", expr(status_sql)))

    return LiveTables(
        deduplicate_feed(
            filter_currency(feed, currency), ["value_date", "direction", "amount"]
        ),
        process_batch,
    )
