"""Executive summary of a clean ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, transform

from cashtide.conventions import ALERT_CURRENCY, CURRENCIES
from cashtide.functions.money import format_money
from cashtide.operators.flows import (
    DAILY_KEYS,
    FLOW_MEASURES,
    currency_totals,
    aggregate_flows,
)

_PROFILE_AGGREGATES = (
    "min(value_date) AS first_date",
    "max(value_date) AS last_date",
    "coalesce(sum(n_rows), 0) AS n_movements",
    "count(DISTINCT value_date) AS n_days",
)


def period_profile(flows: DataFrame) -> DataFrame:
    """Return one row with the first and last date, row count and active date count across all currencies."""
    return aggregate_flows(flows, ["value_date"], ["n_rows"]).selectExpr(
        *_PROFILE_AGGREGATES
    )


def executive_summary(flows: DataFrame) -> DataFrame:
    """Return one row with the :func:`period_profile`, flow totals per currency and the number of alert days."""
    total_exprs = [
        f"coalesce(sum({name}) FILTER (WHERE currency = '{currency}'), 0) AS {currency.lower()}_{name}"
        for currency in CURRENCIES
        for name in FLOW_MEASURES
    ]
    alert_days = (
        f"count_if(currency = '{ALERT_CURRENCY}' AND net_flow < 0) AS alert_days"
    )
    return aggregate_flows(flows, DAILY_KEYS, [*FLOW_MEASURES, "n_rows"]).selectExpr(
        *_PROFILE_AGGREGATES, *total_exprs, alert_days
    )


def headline_amounts(flows: DataFrame) -> DataFrame:
    """Return one row per currency and measure, with the total as a number and as an aligned currency string."""
    totals = currency_totals(flows).unpivot(
        "currency", list(FLOW_MEASURES), "measure", "total"
    )
    return totals.withColumn("total_text", format_money("total", "currency"))


def format_summary(summary: DataFrame) -> str:
    """Format the :func:`executive_summary` row for console output."""
    amount_exprs = {
        f"{currency} {name.replace('_', ' ')}": f"struct({currency.lower()}_{name} AS total, '{currency}' AS currency)"
        for currency in CURRENCIES
        for name in FLOW_MEASURES
    }
    amount_array = expr(f"array({', '.join(amount_exprs.values())})")
    formatted_amounts = transform(
        amount_array, lambda amount: format_money(amount["total"], amount["currency"])
    )
    row = summary.withColumn("amounts", formatted_amounts).first()
    lines = {
        "Period": (
            f"{row.first_date} to {row.last_date}" if row.first_date else "no movements"
        ),
        "Movements": f"{row.n_movements:,}",
        "Active days": f"{row.n_days:,}",
        **dict(zip(amount_exprs, row.amounts)),
        "Alert days": f"{row.alert_days:,} with negative {ALERT_CURRENCY} flow",
    }
    return "\n".join(f"{label:<14}{value}" for label, value in lines.items())
