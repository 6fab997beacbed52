"""Operators for the postings feed, which has at-least-once delivery. Rows with the same id are identical."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from cashtide.functions.money import SIGNED_AMOUNT
from cashtide.operators.catalog import enrich_with_product
from cashtide.operators.constraints import (
    Rule,
    domain_rules,
    first_violation,
    length_rules,
)
from cashtide.operators.flows import by_month, aggregate_flows, format_months
from cashtide.operators.liquidity import with_balance
from cashtide.scaling.joins import broadcast_if_small
from cashtide.schemas import MOVEMENT_COLUMNS

FLOW_COLUMNS = ("direction", "amount", "currency")


def deduplicate_postings(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per id, selecting only the id and ``columns`` to reduce shuffle size."""
    return feed.select("movement_id", *columns).distinct()


def find_existing_rows(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ledger rows whose id is among the distinct ids of ``incoming``.

    Filtering on the incoming id range lets the scan skip most of a ledger that is appended in id order. A small
    batch is broadcast to avoid shuffling the ledger.
    """
    ids = incoming.select("movement_id")
    min_id, max_id = ids.agg(F.min("movement_id"), F.max("movement_id")).first()
    in_range = ledger.filter(col("movement_id").between(min_id, max_id))
    return in_range.join(broadcast_if_small(ids), "movement_id", "left_semi")


def find_new_rows(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows of ``incoming`` whose id is not in the ledger. Expects one incoming row per id."""
    return incoming.join(
        find_existing_rows(ledger.select("movement_id"), incoming),
        "movement_id",
        "left_anti",
    )


def unknown_product_rule() -> Rule:
    """Return the product foreign key rule for rows enriched by :func:`enrich_with_product`."""
    return Rule(
        "product_id",
        "foreign_key",
        expr("product_id IS NOT NULL AND product_name IS NULL"),
    )


def classify_postings(
    postings: DataFrame, ledger: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the merge ``outcome`` to deduplicated postings. Existing ledger rows always take precedence.

    The outcome is ``already_stored``, ``conflict`` (stored with different values), ``invalid`` or ``inserted``.
    ``fault`` names the first constraint that a posting violates.
    """
    row_struct = struct(*MOVEMENT_COLUMNS)
    existing = find_existing_rows(ledger, postings).select(
        "movement_id", row_struct.alias("stored")
    )
    violation = first_violation(
        [*domain_rules(), unknown_product_rule(), *length_rules(MOVEMENT_COLUMNS)]
    )
    outcome = (
        when(col("stored") == row_struct, "already_stored")
        .when(isnotnull("stored"), "conflict")
        .when(isnotnull("fault"), "invalid")
        .otherwise("inserted")
    )
    validated = enrich_with_product(postings, products).withColumn("fault", violation)
    return validated.join(existing, "movement_id", "left").select(
        *postings.columns, outcome.alias("outcome"), "fault"
    )


def intraday_liquidity_low(feed: DataFrame) -> DataFrame:
    """Return each posting day's lowest position, when it was first reached, and the resulting funding need.

    The minimum is computed in two stages, per minute and then per day, so that no single task has to process all
    the postings of a high-volume day.
    """
    postings = deduplicate_postings(
        feed.filter("currency IS NOT NULL"), ["posted_at", *FLOW_COLUMNS]
    )
    timestamp_totals = aggregate_flows(
        postings, ["currency", "posted_at"], ["net_flow"]
    ).selectExpr(
        "*",
        "CAST(posted_at AS DATE) AS posting_date",
        "hour(posted_at) * 60 + minute(posted_at) AS minute",
    )
    day_keys = ["currency", "posting_date"]
    minute_lows = (
        with_balance(timestamp_totals, [*day_keys, "minute"], "posted_at")
        .groupBy(*day_keys, "minute")
        .agg(
            expr("min(struct(balance, posted_at)) AS low"),
            expr("sum(net_flow) AS net_flow"),
        )
    )
    daily_lows = (
        with_balance(minute_lows, day_keys, "minute")
        .groupBy(*day_keys)
        .agg(
            expr(
                "min(struct(balance - net_flow + low.balance AS position, low.posted_at)) AS low"
            ),
            expr("sum(net_flow) AS net_flow"),
        )
    )
    return daily_lows.selectExpr(
        *day_keys,
        "low.position AS lowest_position",
        "low.posted_at AS lowest_at",
        "net_flow",
        "greatest(-low.position, 0) AS funding_need",
    )


def month_close_restatements(feed: DataFrame) -> DataFrame:
    """Report how postings booked after month end changed the net flow reported at close."""
    dated = feed.withColumn("posting_date", col("posted_at").cast("date"))
    postings = deduplicate_postings(
        dated, ["posting_date", "value_date", *FLOW_COLUMNS]
    ).selectExpr(
        "*",
        "posting_date > last_day(value_date) AS late",
        f"CAST({SIGNED_AMOUNT} AS DECIMAL(38, 2)) AS net",
    )
    monthly = postings.groupBy(by_month(), "currency").agg(
        expr("coalesce(sum(net) FILTER (WHERE NOT late), 0) AS net_at_close"),
        expr("coalesce(sum(net) FILTER (WHERE late), 0) AS late_net_flow"),
        expr("sum(net) AS net_flow"),
        expr("count_if(late) AS n_late"),
        expr(
            "max(datediff(posting_date, value_date)) FILTER (WHERE late) AS max_delay_days"
        ),
    )
    return format_months(monthly)
