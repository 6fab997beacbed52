"""Business calendar (Monday to Friday, with no holiday handling) and ledger date coverage."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_add, isnull, lit, when

from cashtide.functions.calendar import is_business_day
from cashtide.scaling.scratch import checkpoint_frame


def explode_business_days(
    date_ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode each row into one row per business day (``value_date``) from ``start_col`` to ``end_col`` inclusive."""
    exploded = date_ranges.filter(f"{start_col} <= {end_col}").selectExpr(
        "*", f"explode(sequence(0, datediff({end_col}, {start_col}))) AS _step"
    )
    return (
        exploded.withColumn("value_date", date_add(start_col, "_step"))
        .drop("_step")
        .filter(is_business_day("value_date"))
    )


def business_calendar(
    spark: SparkSession, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return the business days from ``start`` to ``end`` inclusive; empty if ``start`` is after ``end``."""
    date_range = spark.range(1, numPartitions=1).select(
        lit(start).alias("first_date"), lit(end).alias("last_date")
    )
    return explode_business_days(date_range, "first_date", "last_date").select(
        "value_date"
    )


def business_day_coverage(movements: DataFrame) -> DataFrame:
    """Label dates in the ledger's range as ``active`` or ``missing`` business days, or ``weekend`` days with data."""
    daily_counts = checkpoint_frame(movements.groupBy("value_date").count())
    date_range = daily_counts.selectExpr(
        "min(value_date) AS first_date", "max(value_date) AS last_date"
    )
    calendar = explode_business_days(date_range, "first_date", "last_date").select(
        "value_date"
    )
    status = (
        when(isnull("count"), "missing")
        .when(is_business_day("value_date"), "active")
        .otherwise("weekend")
    )
    return calendar.join(daily_counts, "value_date", "full").select(
        "value_date",
        coalesce("count", lit(0)).alias("n_movements"),
        status.alias("status"),
    )
