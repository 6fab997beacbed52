"""Aggregate inflow, outflow and net flow over any grouping of movements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, explode, lit

from cashtide.conventions import CURRENCIES, INFLOW, OUTFLOW
from cashtide.functions.calendar import month_key, month_start
from cashtide.functions.money import SIGNED_AMOUNT

DAILY_KEYS = ("value_date", "currency")
FLOW_MEASURES = ("inflow", "outflow", "net_flow")
ACTIVITY_MEASURES = (*FLOW_MEASURES, "n_movements")

_INFLOW = f"coalesce(sum(amount) FILTER (WHERE direction = '{INFLOW}'), 0)"
_OUTFLOW = f"coalesce(sum(amount) FILTER (WHERE direction = '{OUTFLOW}'), 0)"
_OTHER = f"coalesce(sum(amount) FILTER (WHERE direction IS NULL OR direction NOT IN ('{INFLOW}', '{OUTFLOW}')), 0)"
_SUMS = {
    "inflow": _INFLOW,
    "outflow": _OUTFLOW,
    "other_amount": _OTHER,
    "net_flow": f"coalesce(sum({SIGNED_AMOUNT}), 0)",
    "volume": "coalesce(sum(amount), 0)",
}
_COUNTS = {"n_movements": "count(movement_id)", "n_rows": "count(*)"}


def flow_measures(names: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the named measures. Sums are ``decimal(38,2)`` and default to 0.

    ``inflow``, ``outflow``  sum of amounts with exactly that direction; neither is negated
    ``other_amount``         sum of amounts with any other direction, including null
    ``net_flow``             inflow minus outflow and other amounts
    ``volume``               sum of all amounts, regardless of direction
    ``n_movements``          count of rows with a non-null id
    ``n_rows``               count of all rows
    """
    sum_exprs = dict(_SUMS)
    if "outflow" in names:
        # High-precision decimal additions dominate scan time; three disjoint sums need only one addition per row.
        sum_exprs["net_flow"] = f"{_INFLOW} - {_OUTFLOW} - {_OTHER}"
    measure_exprs = {
        name: f"CAST({expr} AS DECIMAL(38, 2))" for name, expr in sum_exprs.items()
    } | _COUNTS
    return [F.expr(f"{measure_exprs[name]} AS {name}") for name in names]


def aggregate_flows(
    flows: DataFrame,
    keys: Sequence[Column | str],
    measures: Sequence[str] = ACTIVITY_MEASURES,
) -> DataFrame:
    """Group by ``keys`` and compute the requested :func:`flow_measures`.

    ``flows`` can hold movements or the same measures pre-aggregated at a finer grain, so every report built on
    this function can run from a stored daily table instead of the ledger.
    """
    if "amount" in flows.columns:
        return flows.groupBy(*keys).agg(*flow_measures(measures))
    return flows.groupBy(*keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in measures]
    )


def sort_by_date_and_currency(daily: DataFrame) -> DataFrame:
    """Sort by date, then by currency with nulls last."""
    return daily.orderBy("value_date", asc_nulls_last("currency"))


def daily_net_flow(flows: DataFrame) -> DataFrame:
    """Compute inflow, outflow and net flow for each date and currency that has movements."""
    return sort_by_date_and_currency(aggregate_flows(flows, DAILY_KEYS, FLOW_MEASURES))


def daily_activity(flows: DataFrame) -> DataFrame:
    """Compute the :func:`daily_net_flow` measures plus the movement count."""
    return sort_by_date_and_currency(
        aggregate_flows(flows, DAILY_KEYS, ACTIVITY_MEASURES)
    )


def by_month() -> Column:
    """Return the ``month`` grouping key as a date; :func:`format_months` converts it to a string after aggregation."""
    return month_start("value_date").alias("month")


def format_months(monthly: DataFrame) -> DataFrame:
    """Format the ``month`` date column as a ``yyyy-MM`` string."""
    return monthly.withColumn("month", month_key("month"))


def monthly_summary(flows: DataFrame) -> DataFrame:
    """Compute inflow, outflow and net flow for each month and currency that has movements."""
    monthly = format_months(
        aggregate_flows(flows, [by_month(), "currency"], FLOW_MEASURES)
    )
    return monthly.orderBy("month", asc_nulls_last("currency"))


def monthly_net_by_currency(
    flows: DataFrame, currencies: Sequence[str] = CURRENCIES, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot net flow on ``currencies``, with one row per ``by`` group and month that has movements in any currency."""
    monthly = format_months(
        aggregate_flows(flows, [*by, by_month(), "currency"], ["net_flow"])
    )
    pivoted = (
        monthly.groupBy(*by, "month")
        .pivot("currency", list(currencies))
        .sum("net_flow")
    )
    columns = [
        coalesce(currency, lit(0)).alias(f"{currency.lower()}_net_flow")
        for currency in currencies
    ]
    return pivoted.select(*by, "month", *columns).orderBy(*by, "month")


def currency_totals(
    flows: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Compute inflow, outflow and net flow for each listed currency, zero-filling those without movements."""
    totals = aggregate_flows(
        flows.filter(col("currency").isin(*currencies)), ["currency"], FLOW_MEASURES
    )
    currency_rows = flows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(currencies))).alias("currency")
    )
    zero_totals = currency_rows.withColumns(dict.fromkeys(FLOW_MEASURES, lit(0)))
    return aggregate_flows(totals.unionByName(zero_totals), ["currency"], FLOW_MEASURES)
