"""Data quality reports for manual review: duplicates, label variants, and breaks between sources and report sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from cashtide.conventions import CURRENCIES, DIRECTIONS
from cashtide.functions.parsing import parse_date, parse_id
from cashtide.functions.text import clean_currency, clean_direction
from cashtide.operators.cleaning import (
    rejection_reason_code,
    is_incomplete,
    find_duplicate_ids,
)
from cashtide.operators.constraints import domain_rules, first_violation
from cashtide.operators.flows import by_month, flow_measures, format_months
from cashtide.scaling.joins import join_lookup
from cashtide.scaling.ordering import with_previous_row
from cashtide.schemas import MOVEMENT_COLUMNS

RECONCILED_COLUMNS = (
    "value_date",
    "product_id",
    "direction",
    "amount",
    "currency",
    "counterparty",
)
BOOKING_COLUMNS = ("amount", "product_id", "counterparty", "direction", "currency")


def duplicate_id_review(raw: DataFrame) -> DataFrame:
    """Count rows and distinct versions per duplicate id; ``lost`` flags an invalid first row with a valid later one."""
    rows = raw.select(
        "ingest_order", parse_id("movement_id").alias("id"), *MOVEMENT_COLUMNS[1:]
    )
    versions = (
        join_lookup(rows, find_duplicate_ids(raw).select("id"), ["id"], "left_semi")
        .groupBy("id", *MOVEMENT_COLUMNS[1:])
        .agg(count("*").alias("copies"), F.min("ingest_order").alias("first_seen"))
        .withColumn("usable", rejection_reason_code() == 0)
    )
    return versions.groupBy(col("id").alias("movement_id")).agg(
        F.sum("copies").alias("n_copies"),
        count("*").alias("n_versions"),
        F.min("first_seen").alias("first_ingest_order"),
        expr("any(usable) AND NOT min_by(usable, first_seen) AS lost"),
    )


def label_spelling_census(raw: DataFrame) -> DataFrame:
    """Count each raw direction and currency value, with its normalised form and whether the ledger allows it."""
    pair_counts = raw.groupBy("direction", "currency").count()
    labels = pair_counts.unpivot(
        "count", ["direction", "currency"], "column_name", "raw_value"
    ).dropna()
    value_counts = labels.groupBy("column_name", "raw_value").agg(
        F.sum("count").alias("n_rows")
    )
    is_direction = col("column_name") == "direction"
    raw_value = col("raw_value")
    cleaned = when(is_direction, clean_direction(raw_value)).otherwise(
        clean_currency(raw_value)
    )
    is_allowed = when(is_direction, cleaned.isin(*DIRECTIONS)).otherwise(
        cleaned.isin(*CURRENCIES)
    )
    return value_counts.select(
        "column_name",
        "raw_value",
        cleaned.alias("clean_value"),
        is_allowed.alias("allowed"),
        "n_rows",
    )


def arrival_quality(raw: DataFrame) -> DataFrame:
    """Count raw rows that are incomplete, late or have an invalid label or date, per arrival date. Works on streams."""
    dated = raw.withColumns(
        {
            "received_date": col("received_at").cast("date"),
            "day": parse_date("value_date"),
        }
    )
    return dated.groupBy("received_date").agg(
        count("*").alias("n_rows"),
        count_if(is_incomplete()).alias("n_incomplete"),
        count(first_violation(domain_rules())).alias("n_bad_label"),
        expr("count_if(value_date IS NOT NULL AND day IS NULL) AS n_bad_date"),
        expr("count_if(day < received_date) AS n_late"),
    )


def suspected_double_bookings(movements: DataFrame, within_days: int = 3) -> DataFrame:
    """Find movements that match a previous one on all ``BOOKING_COLUMNS`` at most ``within_days`` days apart."""
    candidates = movements.filter("counterparty IS NOT NULL AND amount != 0")
    with_previous = with_previous_row(
        candidates.select(*BOOKING_COLUMNS, "value_date", "movement_id")
    )
    return (
        with_previous.filter(
            " AND ".join(f"{name} <=> previous.{name}" for name in BOOKING_COLUMNS)
        )
        .selectExpr(
            "movement_id",
            "previous.movement_id AS previous_id",
            "value_date",
            "datediff(value_date, previous.value_date) AS days_apart",
            "counterparty",
            "amount",
        )
        .filter(col("days_apart") <= within_days)
    )


def reconcile(export: DataFrame, database: DataFrame) -> DataFrame:
    """Compare a cleaned export with the stored ledger, returning missing or mismatched ids and differing columns."""
    left = (
        export.filter("movement_id IS NOT NULL")
        .select("movement_id", *RECONCILED_COLUMNS)
        .alias("export")
    )
    right = database.select("movement_id", *RECONCILED_COLUMNS).alias("database")
    diff_sql = ", ".join(
        f"IF(export.{name} <=> database.{name}, NULL, '{name}')"
        for name in RECONCILED_COLUMNS
    )
    compared = left.join(
        right, expr("export.movement_id = database.movement_id"), "full"
    ).selectExpr(
        "coalesce(export.movement_id, database.movement_id) AS movement_id",
        """CASE WHEN database.movement_id IS NULL THEN 'only_export'
                WHEN export.movement_id IS NULL THEN 'only_database'
                ELSE 'different' END AS status""",
        f"IF(export.movement_id = database.movement_id, concat_ws(',', {diff_sql}), NULL) AS differing_columns",
        "export.amount AS export_amount",
        "database.amount AS database_amount",
    )
    return compared.filter("differing_columns IS DISTINCT FROM ''")


def report_tie_out(ledger: DataFrame) -> DataFrame:
    """Return a clean ledger's flows and the amounts excluded from individual report sheets, per month and currency."""
    nullable_columns = {
        "net_without_product": "product_name",
        "net_without_counterparty": "counterparty",
    }
    excluded_net_flows = [
        expr(
            f"CAST(coalesce(sum(signed_amount) FILTER (WHERE {column} IS NULL), 0) AS DECIMAL(38, 2)) AS {name}"
        )
        for name, column in nullable_columns.items()
    ]
    flows = flow_measures(["inflow", "outflow", "other_amount", "net_flow"])
    return format_months(
        ledger.groupBy(by_month(), "currency").agg(*flows, *excluded_net_flows)
    )
