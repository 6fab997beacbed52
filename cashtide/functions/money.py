"""Exact decimal arithmetic and formatting for money."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    create_map,
    expr,
    format_number,
    format_string,
    lit,
    try_divide,
    try_element_at,
    when,
)

from cashtide.conventions import (
    CURRENCY_SYMBOLS,
    DATABASE_ALERT,
    INFLOW,
    NO_ALERT_STATUS,
)
from cashtide.schemas import AMOUNT

Rounding = Literal["half_up", "half_even"]

SIGNED_AMOUNT = f"IF(direction = '{INFLOW}', amount, -amount)"
_ROUNDERS = {"half_up": F.round, "half_even": bround}


def signed_amount() -> Column:
    """Return ``amount`` for inflows and ``-amount`` for any other direction, including null."""
    return expr(SIGNED_AMOUNT)


def round_money(value: Column, mode: Rounding = "half_up") -> Column:
    """Round to cents; ties go away from zero (``half_up``) or to the even cent (``half_even``)."""
    if mode not in _ROUNDERS:
        raise ValueError(f"rounding must be one of {sorted(_ROUNDERS)}, not {mode!r}")
    return _ROUNDERS[mode](value, 2)


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient, or null when the divisor is zero."""
    return try_divide(dividend, divisor)


def mean_amount(total_col: str, count_col: str, mode: Rounding = "half_up") -> Column:
    """Divide ``total_col`` by ``count_col`` and round to cents.

    Spark keeps only six decimal places for ``avg`` or a 38-digit quotient, so double rounding can be off by a
    cent. A 25-digit dividend keeps fifteen places, enough to round correctly for up to 10^13 rows.
    """
    return round_money(
        safe_ratio(col(total_col).cast("decimal(25,2)"), count_col), mode
    ).cast(AMOUNT)


def liquidity_status(net_flow: Column, alert_label: str = DATABASE_ALERT) -> Column:
    """Return ``alert_label`` if the net flow is strictly negative, otherwise ``OK``."""
    return when(net_flow < 0, alert_label).otherwise(NO_ALERT_STATUS)


def format_money(value: Column | str, currency: Column | str) -> Column:
    """Format an amount with its currency symbol, aligned for display and independent of locale.

    Falls back to the currency code when no symbol is defined.
    """
    symbols = create_map(
        *[lit(text) for pair in CURRENCY_SYMBOLS.items() for text in pair]
    )
    symbol = coalesce(try_element_at(symbols, currency), currency)
    return format_string("%-3s%18s", symbol, format_number(value, 2))
