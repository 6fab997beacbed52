"""Time-based split of the daily history into training and holdout periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub

from cashtide.operators.flows import DAILY_KEYS, aggregate_flows
from cashtide.scaling.scratch import checkpoint_frame


def build_daily_history(
    flows: DataFrame, measures: list[str], holdout_days: int
) -> DataFrame:
    """Return totals per date and currency, with a ``cutoff`` set ``holdout_days`` before the ledger's latest date."""
    daily = checkpoint_frame(aggregate_flows(flows, DAILY_KEYS, measures))
    return daily.withColumn(
        "cutoff", daily.agg(date_sub(F.max("value_date"), holdout_days)).scalar()
    )
